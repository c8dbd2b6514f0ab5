"""Entry point for ``python -m starhash`` and for spark-submit."""

import sys

from starhash.cli import main

if __name__ == "__main__":
    sys.exit(main())
