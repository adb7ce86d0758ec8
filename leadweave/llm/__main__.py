"""Command-line entry point for the corpus jobs: ``python -m leadweave.llm``."""

import sys

from leadweave.cli import main

sys.exit(main(packages=["llm"]))
