"""Entry point for ``python -m playtrail.llm`` and ``spark-submit``."""

from playtrail.llm.cli import main

if __name__ == "__main__":
    main()
