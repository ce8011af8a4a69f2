"""Entry point for `python -m strataframe` and for `spark-submit`."""

from strataframe.cli import main

if __name__ == "__main__":
    main()
