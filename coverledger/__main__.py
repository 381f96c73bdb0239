"""Entry point for ``python -m coverledger`` and for ``spark-submit``."""

import sys

from coverledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
