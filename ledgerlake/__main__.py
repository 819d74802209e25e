"""CLI entry point for `python -m ledgerlake` and spark-submit."""

import sys

from ledgerlake.cli import main

sys.exit(main())
