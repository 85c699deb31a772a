"""Makes the package runnable with ``python -m clickstat`` and with ``spark-submit``."""

from clickstat.cli import main

if __name__ == "__main__":
    main()
