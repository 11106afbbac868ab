"""Entry point for ``python -m eventpulse`` and for ``spark-submit``."""

import sys

from eventpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
