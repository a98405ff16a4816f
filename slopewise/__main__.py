"""Entry point for `python -m slopewise` and for `spark-submit`."""

from slopewise.cli import main

if __name__ == "__main__":
    main()
