"""CLI entry point for ``python -m caskline`` and ``spark-submit``."""

from caskline.cli import main

if __name__ == "__main__":
    main()
