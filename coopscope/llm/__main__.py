"""Run one corpus query from the command line."""

from coopscope.cli import main
from coopscope.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
