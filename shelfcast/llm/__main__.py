"""Entry point for ``python -m shelfcast.llm`` and ``spark-submit``."""

import sys

from shelfcast.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
