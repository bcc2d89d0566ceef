"""Entry point for ``python -m lakewright`` and spark-submit."""

import sys

from lakewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
