"""CLI entry point for ``python -m ledgerlake`` and ``spark-submit ledgerlake/__main__.py``."""

from ledgerlake.cli import main

main()
