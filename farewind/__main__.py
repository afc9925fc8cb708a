"""Entry point for ``python -m farewind`` and ``spark-submit``."""

from farewind.cli import main

if __name__ == "__main__":
    main()
