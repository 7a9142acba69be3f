"""Entry point for `python -m crewbalance` and `spark-submit`."""

import sys

from crewbalance.cli import main

if __name__ == "__main__":
    sys.exit(main())
