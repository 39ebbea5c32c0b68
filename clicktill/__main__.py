"""CLI entry point for ``python -m clicktill`` and ``spark-submit``."""

from clicktill.cli import main

if __name__ == "__main__":
    main()
