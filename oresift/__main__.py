"""Entry point for ``python -m oresift`` and ``spark-submit``."""

from oresift.cli import main

if __name__ == "__main__":
    main()
