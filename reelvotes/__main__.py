"""Entry point for ``python -m reelvotes`` and ``spark-submit``."""

from reelvotes.cli import main

if __name__ == "__main__":
    main()
