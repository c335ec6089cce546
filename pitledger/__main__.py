"""CLI entry point for ``python -m pitledger`` and spark-submit."""

from pitledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
