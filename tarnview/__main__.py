"""Entry point for ``python -m tarnview`` and ``spark-submit``."""

from tarnview.cli import main

if __name__ == "__main__":
    main()
