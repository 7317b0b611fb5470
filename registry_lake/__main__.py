"""Entry point for ``python -m registry_lake`` and ``spark-submit``."""

import sys

from registry_lake.cli import main

sys.exit(main())
