"""CLI entry point for ``python -m twinprint`` and spark-submit."""

import sys

from twinprint.cli import main

if __name__ == "__main__":
    sys.exit(main())
