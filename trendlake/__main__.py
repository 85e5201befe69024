"""Entry point for ``python -m trendlake`` and for spark-submit."""

from trendlake.cli import main

if __name__ == "__main__":
    main()
