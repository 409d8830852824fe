"""CLI entry point for `python -m pennant` and `spark-submit`."""

from pennant.cli import main

if __name__ == "__main__":
    main()
