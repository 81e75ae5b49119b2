"""CLI entry point. Run with ``python -m matchmart`` or pass this file to ``spark-submit``."""

import sys

from matchmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
