"""Entry point for `python -m coopscope` and for spark-submit."""

from coopscope.cli import main

if __name__ == "__main__":
    main()
