"""Entry point for ``python -m gradewood`` and for ``spark-submit``."""

import sys

from gradewood.cli import main

if __name__ == "__main__":
    sys.exit(main())
