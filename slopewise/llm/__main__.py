"""Run a corpus job: `python -m slopewise.llm --help`."""

from slopewise.cli import main
from slopewise.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
