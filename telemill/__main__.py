"""Entry point for `python -m telemill` and `spark-submit`."""

import sys

from telemill.cli import main

sys.exit(main())
