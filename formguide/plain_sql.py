"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

The queries are in ``sql`` directories next to the jobs. They favour clarity over scalability, and
the tests compare job output against them. ``{{name}}`` inlines another query as a subquery.
"""

import re
from functools import cache
from importlib import resources

_PACKAGES = ("formguide.plans", "formguide.streaming")


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }


def list_query_names() -> list[str]:
    """Return the sorted names of the reference queries."""
    return sorted(_load_statements())


def build_standalone_sql(name: str) -> str:
    """Return the named query with all referenced queries inlined recursively."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{build_standalone_sql(match[1])})",
        _load_statements()[name],
    )
