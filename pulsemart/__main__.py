"""Entry point for ``python -m pulsemart`` and ``spark-submit``."""

import sys

from pulsemart.cli import main

sys.exit(main())
