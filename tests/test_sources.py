"""Tests for reading tables in each supported format and publishing releases."""

import json
import threading

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from formguide.runtime import (
    checkpoint,
    run_concurrently,
    make_durable_materialiser,
    new_scratch_path,
    staged,
    sweeping,
    temporary_tables,
)
from formguide.settings import CSV_ROWS_ARE_LINES
from formguide.sources.csv_files import read_csv, write_csv
from formguide.sources.files import exists
from formguide.sources.releases import get_latest_release, new_release, require_release
from formguide.sources.schemas import SCHEMAS
from formguide.sources.tables import (
    MissingTableError,
    absent_columns,
    read_table,
    read_table_or_empty,
    stream_table,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_input_df,
    make_match_row,
    session_settings,
)

READ_ERRORS = (Py4JJavaError, PySparkException)
SMALL_SPLITS_CONF = {
    CSV_ROWS_ARE_LINES: "true",
    "spark.sql.files.maxPartitionBytes": "3000",
}


@pytest.mark.parametrize(
    "name", ["league_schedule", "stored_matches", "published_forecasts"]
)
def test_csv_and_parquet_reads_return_same_rows(spark, awkward_dir, tmp_path, name):
    parquet_df = read_table(spark, awkward_dir, name)
    write_csv(parquet_df, f"{tmp_path}/{name}.csv")
    assert_same_rows(
        read_table(spark, str(tmp_path), name).toArrow(), parquet_df.toArrow()
    )


def test_feature_arrays_are_exported_as_json(spark, tmp_path):
    write_csv(spark.sql("SELECT array(1.5D, -2D) AS features"), f"{tmp_path}/vectors")
    assert json.loads(read_csv(spark, f"{tmp_path}/vectors").first().features) == [
        1.5,
        -2,
    ]


def test_external_csv_is_conformed_to_declared_schema(spark, tmp_path):
    (tmp_path / "stored_matches.csv").write_bytes(
        b"league,season,game_id,match_date,home_team,away_team,venue,home_score,away_score\r\n"
        b'TST-League,2425,007,2024-08-01 00:00:00,"Ash, The",Birch,Park,2.0,\r\n'
    )
    expected_df = create_input_df(
        spark,
        "stored_matches",
        [make_match_row("007", "2024-08-01", "Ash, The", "Birch", 2)],
    )
    data_dir = str(tmp_path)
    assert_same_rows(
        read_table(spark, data_dir, "stored_matches").toArrow(), expected_df.toArrow()
    )
    assert absent_columns(spark, data_dir, "stored_matches", ["season", "home_xg"]) == [
        "home_xg"
    ]


def test_game_ids_are_stable_across_input_splits_and_added_rows(spark, tmp_path):
    def generate_game_ids(subdir: str, lines: list[str]) -> dict:
        (tmp_path / subdir).mkdir()
        header = "league,season,date,home_team,away_team,home_score\n"
        (tmp_path / subdir / "stored_matches.csv").write_text(header + "".join(lines))
        games_by_id = collect_by_key(
            read_table(spark, str(tmp_path / subdir), "stored_matches")
        )
        assert len(games_by_id) == len(lines)
        return {game_id: row[1:6] for game_id, row in games_by_id.items()}

    lines = [f"TST-League,2526,2025-09-01,Club {n % 250},Yew,\n" for n in range(300)]
    lines += ["TST-League,2526,,Ash,,\n", "TST-League,2526,,,Ash,\n"]
    before = generate_game_ids("before", lines)
    played_lines = [line.replace(",\n", ",1\n") for line in reversed(lines)]
    with session_settings(spark, SMALL_SPLITS_CONF):
        after = generate_game_ids(
            "after", ["TST-League,2526,2025-08-01,New,Yew,\n", *played_lines]
        )
    assert before.items() < after.items()


def test_csv_without_multiline_records_is_split_across_partitions(spark, tmp_path):
    lines = [f'"Club, {n}",2025-01-01,{n}\n' for n in range(1000)]
    (tmp_path / "elo_history.csv").write_text("team,from,elo\n" + "".join(lines))
    with session_settings(spark, SMALL_SPLITS_CONF):
        history_df = read_table(spark, str(tmp_path), "elo_history")
        rows = sorted(
            history_df.selectExpr("*", "spark_partition_id() AS task").collect()
        )
    assert len({row.task for row in rows}) > 5
    assert [(row.team, row.elo) for row in rows] == [
        (f"Club, {n}", n) for n in range(1000)
    ]


def test_lookup_tables_are_read_from_multiline_json(spark, tmp_path):
    aliases = {"St. Yew": ["Yew", "Sankt Eibe ö"], "Ash": []}
    registry = {"Cup": {"season_start": "Sep", "season_end": "May"}}
    for name, content in (("team_aliases", aliases), ("competitions", registry)):
        text = json.dumps(content, indent=2, ensure_ascii=False)
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")

    assert dict(read_table(spark, str(tmp_path), "team_aliases").collect()) == aliases
    leagues = read_table(spark, str(tmp_path), "competitions").collect()
    assert {league: json.loads(settings) for league, settings in leagues} == registry


def test_missing_table_raises_or_falls_back_to_empty(spark, tmp_path):
    with pytest.raises(MissingTableError, match="elo_history"):
        read_table(spark, str(tmp_path), "elo_history")
    with pytest.raises(MissingTableError, match="elo_feed"):
        stream_table(spark, str(tmp_path), "elo_feed")
    empty_df = read_table_or_empty(spark, str(tmp_path), "elo_history")
    assert empty_df.schema == SCHEMAS["elo_history"] and empty_df.isEmpty()


@pytest.mark.parametrize("file", ["elo_history.parquet", "team_aliases.json"])
def test_corrupt_table_raises_instead_of_falling_back_to_empty(spark, tmp_path, file):
    # Simulate a truncated file.
    (tmp_path / file).write_text('{"Ash": ["Ash')
    with pytest.raises(READ_ERRORS):
        read_table_or_empty(spark, str(tmp_path), file.split(".")[0]).collect()


def test_readers_see_latest_committed_release(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(MissingTableError):
        require_release(spark, output_dir)
    for size in (1, 2):
        with new_release(spark, output_dir) as release:
            release.write(numbers=spark.range(size))
            release.report(size=size)
    with pytest.raises(KeyboardInterrupt), new_release(
        spark, output_dir
    ) as interrupted_release:
        interrupted_release.write(numbers=spark.range(3))
        raise KeyboardInterrupt

    latest_release = get_latest_release(spark, output_dir)
    assert (latest_release.read("numbers").count(), latest_release.facts) == (
        2,
        {"size": 2},
    )


def test_release_can_be_built_from_previous_release(spark, tmp_path):
    with new_release(spark, str(tmp_path)) as first_release:
        first_release.write(numbers=spark.range(5))
    with new_release(spark, str(tmp_path)) as second_release:
        second_release.write(numbers=first_release.read("numbers").where("id > 2"))
    assert get_latest_release(spark, str(tmp_path)).read("numbers").count() == 2


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_temporary_table_cleanup_preserves_staged_results(spark):
    with temporary_tables(spark) as materialise:
        numbers_df = materialise(spark.range(5))
        staged_df = staged(numbers_df.selectExpr("id", "id % 2 AS parity"), "parity")
    assert not any(exists(spark, path) for path in numbers_df.inputFiles())
    assert sorted(row.id for row in staged_df.where("parity = 1").collect()) == [1, 3]


def test_cleanup_removes_intermediate_files_from_all_job_threads(spark):
    existing_df = staged(spark.range(2))
    materialise_durably = make_durable_materialiser(spark)
    with sweeping(spark, checkpoints=True):
        intermediate_dfs = [
            staged(existing_df),
            *run_concurrently(spark, [lambda: checkpoint(existing_df)]),
        ]
        result_df = materialise_durably(intermediate_dfs[0].union(intermediate_dfs[1]))
    paths_per_df = [df.inputFiles() for df in intermediate_dfs]
    assert all(paths_per_df) and not any(
        exists(spark, path) for paths in paths_per_df for path in paths
    )
    assert (existing_df.count(), result_df.count()) == (2, 4)


def test_overlapping_jobs_restore_session_conf(spark):
    original_conf = spark.conf.getAll
    conf_snapshots = []
    first_entered, second_entered, first_exited = (threading.Event() for _ in range(3))

    def run_first_job() -> None:
        with temporary_tables(spark):
            first_entered.set()
            second_entered.wait(30)
        first_exited.set()

    def run_second_job() -> None:
        first_entered.wait(30)
        with temporary_tables(spark):
            second_entered.set()
            first_exited.wait(30)
            conf_snapshots.append(spark.conf.getAll)

    run_concurrently(spark, [run_first_job, run_second_job])
    assert conf_snapshots != [original_conf] and spark.conf.getAll == original_conf


def test_concurrent_actions_preserve_result_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
