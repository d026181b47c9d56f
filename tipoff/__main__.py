"""Entry point for ``python -m tipoff`` and for ``spark-submit``."""

from tipoff.cli import main

if __name__ == "__main__":
    main()
