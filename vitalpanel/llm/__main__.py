"""Entry point for ``python -m vitalpanel.llm`` and ``spark-submit``."""

from vitalpanel.llm.cli import main

if __name__ == "__main__":
    main()
