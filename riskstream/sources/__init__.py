"""Data sources and sinks: tables, topics, model stores and shared directories."""
