"""Entry point for ``python -m gaugeloom`` and for ``spark-submit``."""

from gaugeloom.cli import main

if __name__ == "__main__":
    main()
