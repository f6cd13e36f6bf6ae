"""CLI entry point: run ``python -m caregrade`` or pass this file to ``spark-submit``."""

import sys

from caregrade.cli import main

if __name__ == "__main__":
    sys.exit(main())
