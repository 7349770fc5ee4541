"""CLI entry point for ``python -m slabworks`` and ``spark-submit``."""

from slabworks.cli import main

if __name__ == "__main__":
    main()
