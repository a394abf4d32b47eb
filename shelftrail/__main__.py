"""CLI entry point for ``python -m shelftrail`` and spark-submit."""

import sys

from shelftrail.cli import main

sys.exit(main())
