"""CLI entry point, also usable with ``spark-submit``."""

import sys

from kinseg.cli import main

if __name__ == "__main__":
    sys.exit(main())
