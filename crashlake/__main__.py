"""CLI entry point for ``python -m crashlake`` and ``spark-submit crashlake/__main__.py``."""

from crashlake.cli import main

if __name__ == "__main__":
    main()
