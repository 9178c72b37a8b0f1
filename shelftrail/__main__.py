"""Run a job with `python -m shelftrail`, or pass this file to `spark-submit`."""

import sys

from shelftrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
