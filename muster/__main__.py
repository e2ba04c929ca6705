"""CLI entry point for ``python -m muster`` and spark-submit."""

import sys

from muster.cli import main

if __name__ == "__main__":
    sys.exit(main())
