"""Entry point for `python -m trailmart` and for spark-submit."""

import sys

from trailmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
