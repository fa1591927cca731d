"""CLI entry point for ``python -m loanlake`` and ``spark-submit``."""

from loanlake.cli import main

if __name__ == "__main__":
    main()
