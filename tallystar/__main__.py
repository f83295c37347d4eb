"""Run with ``python -m tallystar``, or pass this file to ``spark-submit``."""

from tallystar.cli import main

if __name__ == "__main__":
    main()
