"""Entry point for ``python -m wardhouse`` and for spark-submit."""

import sys

from wardhouse.cli import main

sys.exit(int(main()))
