"""Entry point for `python -m nightshelf` and for `spark-submit`."""

from nightshelf.cli import main

if __name__ == "__main__":
    main()
