"""CLI entry point for the corpus plans: `python -m turnstile.llm PLAN DATA_DIR [options]`."""

from turnstile.cli import main
from turnstile.llm import plans

if __name__ == "__main__":
    main(modules=[plans])
