"""Jobs that ingest scraped schedules into the match store."""

from collections import Counter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.config import PLAY_STATUSES
from formguide.functions.outcomes import is_played, play_status
from formguide.operators.match_store import (
    merge_scrapes,
    newest_scrapes,
    pending_changes,
)
from formguide.operators.quality import check_row_counts, count_by, with_repair_status
from formguide.operators.schedules import (
    IS_VALID_LINE,
    classify_lines,
    count_outcomes,
    find_misdated_pages,
    split_by_page,
)
from formguide.plans.inputs import (
    read_current_store,
    read_schedule_lines,
    read_scraped_games,
    stored_matches,
)
from formguide.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_small_df,
    staged,
)
from formguide.settings import get_active_seasons
from formguide.sources.csv_files import read_csv, write_csv
from formguide.sources.releases import new_release
from formguide.sources.run_log import logged_run
from formguide.sources.schemas import GAME_COLUMNS, MATCH_COLUMNS
from formguide.sources.tables import absent_columns, read_table

_EXPECTED_COLUMNS = [*GAME_COLUMNS, "score", "home_xg", "away_xg"]


def schedule_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw league and cup schedules into played matches and upcoming fixtures.

    Publishes ``played``, ``fixtures``, ``league_played`` and ``cup_played``, and returns the
    union of the first two. Deduplication is left to ``match_store_merge``.
    """
    valid_lines = classify_lines(
        read_schedule_lines(spark, data_dir), get_active_seasons(spark)
    ).where(IS_VALID_LINE)
    matches = valid_lines.selectExpr("source", "outcome AS status", *MATCH_COLUMNS)
    target_tables = (
        "if(status = 'played', array('played', source || '_played'), array('fixtures'))"
    )
    with new_release(spark, output_dir) as release:
        release.report(
            absent_columns={
                source: absent_columns(
                    spark, data_dir, f"{source}_schedule", _EXPECTED_COLUMNS
                )
                for source in ("league", "cup")
            }
        )
        release.write_split(
            matches,
            F.explode(F.expr(target_tables)),
            ["played", "fixtures", "league_played", "cup_played"],
        )
    return release.read("played", "fixtures")


def schedule_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count raw schedule lines by outcome: played, unplayed, or the reason for rejection.

    Publishes the ``dropped`` lines, unchanged, with their ``reason``.
    """
    lines = read_schedule_lines(spark, data_dir)
    classified = classify_lines(lines, get_active_seasons(spark))
    dropped = classified.where(f"NOT {IS_VALID_LINE}").selectExpr(
        *lines.columns, "outcome AS reason"
    )
    with new_release(spark, output_dir) as release:
        release.write(dropped=dropped)
    return count_outcomes(classified)


def match_store_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Upsert scraped games into the store: results, corrections, new dates and removals.

    Publishes the merged ``store`` and the lines ``without_game_id``. ``store_path`` overrides the
    input store, for example with the output of an earlier run.
    """
    store = read_table(spark, data_dir, "stored_matches", store_path)
    with new_release(spark, output_dir) as release:
        release.write(
            store=merge_scrapes(store, read_scraped_games(spark, data_dir)),
            without_game_id=read_schedule_lines(spark, data_dir).where(
                "game_id IS NULL"
            ),
        )
    return release.read("store")


def match_store_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Recover from a corrupted scrape by merging only valid pages and quarantining invalid games.

    A page is discarded if all its dated lines fall outside its season. Publishes the repaired
    ``store``, the misdated and duplicate games in ``quarantine``, the ``discarded_lines`` and the
    remaining lines ``without_game_id``. Returns every game with its status. ``store_path``
    overrides the input store, for example with the output of an earlier run.
    """
    lines = read_schedule_lines(spark, data_dir)
    discarded_lines, retained_lines = split_by_page(
        lines, staged(find_misdated_pages(lines).where("whole_page"))
    )
    store = read_table(spark, data_dir, "stored_matches", store_path)
    merged = staged(
        merge_scrapes(store, newest_scrapes(retained_lines, get_active_seasons(spark)))
    )
    games = staged(with_repair_status(merged), "status")
    with new_release(spark, output_dir) as release:
        release.write(
            store=games.where("status = 'kept'").select(*MATCH_COLUMNS),
            quarantine=games.where("status != 'kept'"),
            discarded_lines=discarded_lines,
            without_game_id=retained_lines.where("game_id IS NULL"),
        )
    valid_games = release.read("store").withColumn("status", F.lit("kept"))
    return valid_games.unionByName(release.read("quarantine"), allowMissingColumns=True)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games that a refresh would insert, delete or update in the match store."""
    return pending_changes(
        stored_matches(spark, data_dir), read_scraped_games(spark, data_dir)
    )


def refresh_store(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[dict[str, Any]]:
    """Merge the schedules into the store, and publish ``played`` and ``unplayed`` if it changed.

    Starts from the latest release under ``output_dir``, falling back to the stored matches.
    Appends an entry to the run log and returns a change summary for each of the two datasets.
    """
    with logged_run(spark, output_dir) as log_entry:
        store = read_current_store(spark, data_dir, output_dir)
        scrapes = checkpoint(read_scraped_games(spark, data_dir))
        transitions_df = (
            pending_changes(store, scrapes).groupBy("old_status", "new_status").count()
        )
        counts_before, transitions = run_concurrently(
            spark, [lambda: count_by(store, play_status()), transitions_df.collect]
        )

        added, removed = Counter(), Counter()
        for old_status, new_status, game_count in transitions:
            removed[old_status] += game_count
            added[new_status] += game_count
        counts_after = {
            name: counts_before[name] + added[name] - removed[name]
            for name in PLAY_STATUSES
        }

        log_entry["message"] = "nothing new"
        if transitions:
            with new_release(spark, output_dir) as release:
                release.write_split(
                    merge_scrapes(store, scrapes), play_status(), PLAY_STATUSES
                )
                counts_written = count_by(release.read(*PLAY_STATUSES), play_status())
                check_row_counts("Refreshing the store", counts_after, counts_written)
            log_entry["message"] = f"published {release.path}"
    return [
        {
            "dataset": name,
            "rows_before": counts_before[name],
            "rows_after": counts_after[name],
            "rows_added": added[name],
            "rows_removed": removed[name],
            "published": bool(transitions),
        }
        for name in PLAY_STATUSES
    ]


def scrape_refresh_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """After a scrape, refresh the match store, publishing it only if something changed.

    Each of the ``runs`` starts from the previous run's output. The second run is an idempotency
    check and must find nothing to publish.
    """
    output_dir = output_dir or new_scratch_path(spark)
    summaries = [
        {"run_number": run_number, **summary}
        for run_number in range(1, runs + 1)
        for summary in refresh_store(spark, data_dir, output_dir)
    ]
    return create_small_df(
        spark,
        summaries,
        "run_number int, dataset string, rows_before bigint, rows_after bigint,"
        " rows_added bigint, rows_removed bigint, published boolean",
    )


def match_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the store as ``played`` and ``unplayed`` CSV files, then read them back."""
    store = stored_matches(spark, data_dir)
    with new_release(spark, output_dir) as release:
        run_concurrently(
            spark,
            [
                lambda: write_csv(store.where(is_played()), release.location("played")),
                lambda: write_csv(
                    store.where(~is_played()), release.location("unplayed")
                ),
            ],
        )
    played, unplayed = (
        read_csv(spark, release.location(name), store.schema).withColumn(
            "dataset", F.lit(name)
        )
        for name in PLAY_STATUSES
    )
    return played.union(unplayed)
