"""Entry point for ``python -m formguide JOB DATA_DIR`` and ``spark-submit``."""

from formguide.cli import main

if __name__ == "__main__":
    main()
