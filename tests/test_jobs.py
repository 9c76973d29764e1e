"""Tests that the job registry matches the README and jobs need only a session and data directory."""

import inspect
import re
from pathlib import Path

import pytest

from formguide.jobs import JOBS

README = Path(__file__).parents[1] / "README.md"


def test_readme_matches_registered_jobs_per_module():
    rows = re.findall(
        r"^\| `((?:plans|streaming)\.\w+)` \|(.*)", README.read_text("utf-8"), re.M
    )
    documented = {
        (module, job) for module, jobs in rows for job in re.findall(r"`(\w+)`", jobs)
    }
    registered = {
        (job.__module__.removeprefix("formguide."), name) for name, job in JOBS.items()
    }
    assert registered == documented


@pytest.mark.parametrize("name", JOBS)
def test_job_has_docstring_and_no_extra_required_arguments(name):
    assert inspect.getdoc(JOBS[name])
    inspect.signature(JOBS[name]).bind("spark", "data_dir")
