"""CLI entry point for ``python -m volmill`` and ``spark-submit``."""

from volmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
