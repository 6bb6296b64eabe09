"""CLI entry point. Run `python -m shelfcast`, or pass this file to `spark-submit`."""

import sys

from shelfcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
