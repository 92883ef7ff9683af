"""Entry point for ``python -m grandstand``."""

from grandstand.cli import main

if __name__ == "__main__":
    main()
