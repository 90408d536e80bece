"""Entry point for ``python -m reelkin`` and ``spark-submit``."""

from reelkin.cli import main

main()
