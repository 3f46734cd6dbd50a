"""Makes the package runnable with ``python -m ampcast`` or ``spark-submit``."""

from ampcast.cli import main

if __name__ == "__main__":
    main()
