"""CLI entry point for ``python -m repovitals`` and ``spark-submit``."""

from repovitals.cli import main

if __name__ == "__main__":
    main()
