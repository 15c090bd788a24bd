"""CLI entry point for ``python -m darkhours`` and ``spark-submit``."""

from darkhours.cli import main

if __name__ == "__main__":
    main()
