"""Entry point for ``python -m mastwatch`` and for ``spark-submit``."""

import sys

from mastwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
