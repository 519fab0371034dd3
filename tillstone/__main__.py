"""Entry point for ``python -m tillstone`` and for ``spark-submit``."""

import sys

from tillstone.cli import main

if __name__ == "__main__":
    sys.exit(main())
