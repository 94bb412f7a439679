"""CLI entry point for `python -m auditlens` and `spark-submit auditlens/__main__.py`."""

import sys

from auditlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
