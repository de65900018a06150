"""Entry point for ``python -m wordprior`` and ``spark-submit``."""

import sys

from wordprior.cli import main

if __name__ == "__main__":
    sys.exit(main())
