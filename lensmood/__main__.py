"""CLI entry point. Run with `python -m lensmood`, or pass this file to `spark-submit`."""

from lensmood.cli import main

if __name__ == "__main__":
    main()
