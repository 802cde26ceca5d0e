"""Entry point for ``python -m jobgauge`` and ``spark-submit``."""

from jobgauge.cli import main

if __name__ == "__main__":
    main()
