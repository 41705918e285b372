"""CLI entry point: run ``python -m moodline COMMAND``, or pass this file to ``spark-submit``."""

from moodline.cli import main

if __name__ == "__main__":
    main()
