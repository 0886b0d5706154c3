"""Entry point for ``python -m recordflow`` and ``spark-submit``."""

from recordflow.cli.main import main

if __name__ == "__main__":
    main()
