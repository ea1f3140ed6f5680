"""Entry point for ``python -m nextbuy`` and for ``spark-submit``."""

from nextbuy.cli import main

if __name__ == "__main__":
    main()
