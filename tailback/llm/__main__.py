"""Entry point for running the corpus commands with ``python -m tailback.llm``."""

from tailback.llm.cli import main

if __name__ == "__main__":
    main()
