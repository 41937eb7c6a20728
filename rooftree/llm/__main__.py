"""Entry point for `python -m rooftree.llm` and `spark-submit`."""

from rooftree.llm.cli import main

if __name__ == "__main__":
    main()
