"""Entry point for ``python -m lessontally`` and ``spark-submit``."""

import sys

from lessontally.cli import main

if __name__ == "__main__":
    sys.exit(main())
