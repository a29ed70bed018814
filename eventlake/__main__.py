"""CLI entry point for ``python -m eventlake`` and ``spark-submit``."""

import sys

from eventlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
