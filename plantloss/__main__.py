"""CLI entry point for ``python -m plantloss`` and ``spark-submit``."""

from plantloss.cli import main

main()
