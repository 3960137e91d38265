"""Entry point for ``python -m reelvotes.llm`` and ``spark-submit``."""

from reelvotes.llm.cli import main

if __name__ == "__main__":
    main()
