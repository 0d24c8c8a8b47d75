"""Entry point for ``python -m droughtmart`` and spark-submit."""

import sys

from droughtmart.cli import main

sys.exit(main())
