"""CLI entry point, also usable as the ``spark-submit`` application file."""

from tapehouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
