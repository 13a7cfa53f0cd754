"""Entry point for `python -m reviewloom` and `spark-submit`."""

from reviewloom.cli import main

if __name__ == "__main__":
    main()
