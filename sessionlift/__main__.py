"""Entry point for ``python -m sessionlift`` and for ``spark-submit``."""

from sessionlift.cli import main

if __name__ == "__main__":
    main()
