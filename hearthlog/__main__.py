"""CLI entry point: `python -m hearthlog JOB DATA_DIR [--out-dir OUT_DIR]`."""

import sys

from hearthlog.cli import main

if __name__ == "__main__":
    sys.exit(main())
