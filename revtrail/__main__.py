"""Entry point for ``python -m revtrail`` and ``spark-submit``."""

import sys

from revtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
