"""CLI entry point. Run ``python -m pressbox`` or pass this file to ``spark-submit``."""

import sys

from pressbox.cli import main

if __name__ == "__main__":
    sys.exit(main())
