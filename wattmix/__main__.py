"""CLI entry point for ``python -m wattmix`` and ``spark-submit``."""

from wattmix.cli import main

if __name__ == "__main__":
    main()
