"""Entry point for running the corpus jobs with ``python -m shelftrail.llm`` or spark-submit."""

from shelftrail.llm.cli import main

main()
