"""CLI entry point for `python -m tidelake` and `spark-submit`."""

import sys

from tidelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
