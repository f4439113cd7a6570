"""Entry point for ``python -m careloom`` and ``spark-submit careloom/__main__.py``."""

from careloom.cli import main

if __name__ == "__main__":
    main()
