"""Command-line entry point: ``python -m wardhouse``."""

import sys

from wardhouse.cli import main

sys.exit(main())
