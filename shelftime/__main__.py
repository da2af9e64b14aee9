"""CLI entry point for ``python -m shelftime``."""

from shelftime.cli import main

if __name__ == "__main__":
    main()
