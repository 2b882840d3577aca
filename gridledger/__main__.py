"""CLI entry point for `python -m gridledger` and `spark-submit`."""

from gridledger.cli import main

if __name__ == "__main__":
    main()
