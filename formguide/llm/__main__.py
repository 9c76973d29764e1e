"""Run a corpus job: ``python -m formguide.llm JOB DATA_DIR``."""

from formguide.cli import main
from formguide.jobs import discover_jobs
from formguide.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
