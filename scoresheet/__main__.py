"""Command-line entry point for ``python -m scoresheet``."""

import sys

from scoresheet.cli import main

if __name__ == "__main__":
    sys.exit(main())
