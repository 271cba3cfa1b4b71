"""Entry point for ``python -m cobuy`` and for spark-submit."""

from cobuy.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
