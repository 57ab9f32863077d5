"""CLI entry point for ``python -m itemgauge`` and ``spark-submit itemgauge/__main__.py``."""

from itemgauge.cli import main

if __name__ == "__main__":
    main()
