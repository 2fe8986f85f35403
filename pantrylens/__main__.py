"""CLI entry point for ``python -m pantrylens`` and ``spark-submit``."""

from pantrylens.cli import main

if __name__ == "__main__":
    main()
