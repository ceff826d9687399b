"""CLI entry point for ``python -m haulstats`` and ``spark-submit``."""

from haulstats.cli import main

if __name__ == "__main__":
    main()
