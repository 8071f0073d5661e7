"""CLI entry point for ``python -m zonemarts`` and ``spark-submit``."""

from zonemarts.cli import main

if __name__ == "__main__":
    main()
