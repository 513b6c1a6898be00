"""Entry point for ``python -m stormstock`` and ``spark-submit``."""

import sys

from stormstock.cli import main

sys.exit(main())
