"""CLI entry point for ``python -m riskstream`` and ``spark-submit``."""

from riskstream.cli import main

if __name__ == "__main__":
    main()
