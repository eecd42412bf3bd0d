"""CLI entry point for ``python -m eventlens`` and ``spark-submit``."""

from eventlens.cli import main

main()
