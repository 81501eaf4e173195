"""Entry point for ``python -m reelstar`` and for ``spark-submit``."""

from reelstar.cli import main

if __name__ == "__main__":
    main()
