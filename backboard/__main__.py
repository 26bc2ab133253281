"""CLI entry point. Run ``python -m backboard``, or pass this file to ``spark-submit``."""

from backboard.cli import main

if __name__ == "__main__":
    main()
