"""CLI entry point for ``python -m feedaudit`` and ``spark-submit``."""

from feedaudit.cli import main

if __name__ == "__main__":
    main()
