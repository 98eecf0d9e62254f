"""CLI entry point for `python -m tagtide`."""

from tagtide.cli import main

main()
