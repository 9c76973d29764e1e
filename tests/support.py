"""Test helpers for comparing results and building small input tables."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from formguide.plain_sql import build_standalone_sql
from formguide.settings import MAX_BROADCAST_BYTES, MIN_HOT_KEY_ROWS
from formguide.sources.schemas import SCHEMAS

TOLERANCE = 1e-9

# Force small tables onto the large-data code paths: hot key handling and no broadcast joins.
LARGE_DATA_CONF = {
    MIN_HOT_KEY_ROWS: "1",
    MAX_BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(
                    str(files), hive_partitioning=False
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=0, abs_tol=TOLERANCE)
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    return one == other


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float | list)]
        return exact, [
            f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""

    def get_schema(table: pa.Table) -> list[tuple]:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    """Assert that a job's result matches its standalone SQL query on the same tables."""
    assert_same_rows(
        result_df.toArrow(), run_sql(data_dir, build_standalone_sql(job_name))
    )


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables to a directory as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_by_key(df: DataFrame, key: str = "game_id") -> dict:
    """Collect a small DataFrame into a dict of rows indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def day(text: str | None) -> date | None:
    """Parse an ISO date string, passing ``None`` through."""
    return text and date.fromisoformat(text)


def make_match_row(
    game_id, match_date, home, away, home_score=None, away_score=None, **overrides
) -> dict:
    """Build a match store row."""
    return {
        "game_id": game_id,
        "league": "TST-League",
        "season": "2425",
        "match_date": day(match_date),
        "home_team": home,
        "away_team": away,
        "home_score": home_score,
        "away_score": away_score,
        **overrides,
    }


def make_schedule_row(
    row_id, game_id, score, scraped_at="2026-10-12T08:00", **overrides
) -> dict:
    """Build a raw schedule row for the live season."""
    return {
        **make_match_row(game_id, "2026-10-10", "Ash", "Birch", season="2627"),
        "row_id": row_id,
        "scraped_at": datetime.fromisoformat(scraped_at),
        "score": score,
        **overrides,
    }


def make_elo_cache_row(row_id, team, valid_from, elo) -> dict:
    """Build an Elo cache row."""
    return {"row_id": row_id, "team": team, "valid_from": day(valid_from), "elo": elo}


def make_elo_feed_row(row_id, team, valid_from, elo) -> dict:
    """Build an Elo feed row."""
    feed_fields = {"fetched_at": datetime(2026, 10, 12), "valid_from": valid_from}
    return {**make_elo_cache_row(row_id, team, None, elo), **feed_fields}
