"""Entry point for `python -m milepost` and for `spark-submit`."""

import sys

from milepost.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
