"""Entry point for running the package with `python -m tillwright` or `spark-submit`."""

import sys

from tillwright.cli import main

sys.exit(main())
