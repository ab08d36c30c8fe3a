"""Entry point for ``python -m beatcast`` and ``spark-submit``."""

from beatcast.cli import main

if __name__ == "__main__":
    main()
