"""CLI entry point for ``python -m keyloom`` and ``spark-submit``."""

from keyloom.cli import main

if __name__ == "__main__":
    main()
