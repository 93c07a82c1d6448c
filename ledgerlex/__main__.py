"""CLI entry point for ``python -m ledgerlex`` and ``spark-submit``."""

from ledgerlex.cli import main

if __name__ == "__main__":
    main()
