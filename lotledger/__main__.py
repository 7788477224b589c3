"""CLI entry point. Run `python -m lotledger`, or pass this file to `spark-submit`."""

from lotledger.cli import main

if __name__ == "__main__":
    main()
