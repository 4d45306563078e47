"""CLI entry point for `python -m formbook` and `spark-submit formbook/__main__.py`."""

import sys

from formbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
