"""CLI entry point, also used as the spark-submit application script."""

import sys

from tendermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
