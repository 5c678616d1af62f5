"""Entry point for ``python -m starlode`` and ``spark-submit``."""

from starlode.cli import main

if __name__ == "__main__":
    main()
