"""Entry point for ``python -m curbscore`` and ``spark-submit``."""

from curbscore.cli import main

if __name__ == "__main__":
    main()
