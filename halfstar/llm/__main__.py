"""Entry point for ``python -m halfstar.llm``."""

from halfstar.llm.cli import main

main()
