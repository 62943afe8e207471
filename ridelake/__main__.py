"""CLI entry point for ``python -m ridelake`` and ``spark-submit ridelake/__main__.py``."""

import sys

from ridelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
