"""Entry point for ``python -m playworth`` and ``spark-submit``."""

from playworth.cli import main

if __name__ == "__main__":
    main()
