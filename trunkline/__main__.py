"""Entry point for ``python -m trunkline`` and ``spark-submit``."""

from trunkline.cli import main

if __name__ == "__main__":
    main()
