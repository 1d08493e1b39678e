"""CLI entry point for ``python -m hiretrace`` and ``spark-submit``."""

from hiretrace.cli import main

if __name__ == "__main__":
    main()
