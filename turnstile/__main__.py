"""CLI entry point for `python -m turnstile` and `spark-submit`."""

from turnstile.cli import main

if __name__ == "__main__":
    main()
