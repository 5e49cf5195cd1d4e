"""CLI entry point for ``python -m trayledger`` and ``spark-submit``."""

import sys

from trayledger.cli import main

sys.exit(main())
