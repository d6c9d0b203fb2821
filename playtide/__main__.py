"""CLI entry point for ``python -m playtide`` and ``spark-submit playtide/__main__.py``."""

import sys

from playtide.cli import main

sys.exit(main())
