"""Entry point for ``python -m shelflift`` and for ``spark-submit``."""

import sys

from shelflift.cli import main

if __name__ == "__main__":
    sys.exit(main())
