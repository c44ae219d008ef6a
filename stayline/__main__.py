"""CLI entry point: run ``python -m stayline`` or pass this file to ``spark-submit``."""

from stayline.cli import main

if __name__ == "__main__":
    main()
