"""Lets `python -m feedmart.llm` and spark-submit start the command line."""

import sys

from feedmart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
