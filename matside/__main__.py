"""CLI entry point: ``python -m matside`` or ``spark-submit matside/__main__.py``."""

from matside.cli import main

main()
