"""Entry point for ``python -m floorstats`` and ``spark-submit``."""

from floorstats.cli import main

if __name__ == "__main__":
    main()
