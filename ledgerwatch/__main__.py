"""Entry point for ``python -m ledgerwatch`` and ``spark-submit``."""

from ledgerwatch.cli.parser import main

if __name__ == "__main__":
    main()
