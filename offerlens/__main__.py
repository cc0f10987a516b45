"""CLI entry point: `python -m offerlens --help`."""

from offerlens.cli import main

if __name__ == "__main__":
    main()
