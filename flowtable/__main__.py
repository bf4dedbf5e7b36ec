"""Entry point for ``python -m flowtable JOB ...``. This file can also be passed to ``spark-submit``."""

from flowtable.cli import main

if __name__ == "__main__":
    main()
