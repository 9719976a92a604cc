"""Entry point for ``python -m chainwright`` and ``spark-submit``."""

from chainwright.cli import main

if __name__ == "__main__":
    main()
