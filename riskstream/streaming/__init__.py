"""Structured Streaming jobs.

Functions named ``*_writer`` return a ``DataStreamWriter`` with no checkpoint or trigger set, so the
same writer can run live on a topic or once over a backlog (``runs``), or on a table (``replay``).
"""
