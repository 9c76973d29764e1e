"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir

Document = tuple[int | None, str | None]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "carried",
    "row",
    "block",
    "size",
    "found",
    "spans",
    "matches",
    "votes",
    "odd.name",
)

_SYLLABLES = "ba be ko lu mi na po ri su ta vé zo 雪 ß".split()


def make_random_text(
    seed: int, num_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with null or duplicate ids, duplicate rows, and null, blank, short or long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "x"),
        (None, make_random_text(901, 40)),
        (None, None),
        (9005, make_random_text(901, 40)),
        (9006, make_random_text(902, 40)),
        (9006, make_random_text(902, 40)),
        (9006, make_random_text(903, 40)),
        (-(2**62), "😀 \x00 " + make_random_text(904, 30)),
        (2**62, make_random_text(905, 30_000)),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns to test name collisions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({id_column: ids, "text": texts})).coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def read_input_rows(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the selected columns of an input table as tuples."""
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def create_chat_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of conversation turns, with extra columns to test name collisions."""
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    turns = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    conflicting_columns = (
        "conversation",
        "position",
        "part",
        "fault",
        "step",
        "edit",
        "odd.name",
    )
    df = spark.createDataFrame(turns).coalesce(3)
    return df.withColumns({name: F.lit(name) for name in conflicting_columns})


def group_by_conversation(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Return sorted (turn, role, text) tuples per conversation, treating null strings as empty."""
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def make_edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, ties, duplicates, unknown roles, and blank or long text."""
    return [
        (None, 0, "user", "Who am I?"),
        (None, 1, "assistant", None),
        (901, None, "assistant", "First, without a number."),
        (901, None, None, "No role."),
        (901, 4, "user", "Tie b."),
        (901, 4, "user", "Tie a."),
        (901, 4, "user", "Tie a."),
        (901, 9, "tool", "😀 \x00 done.\n"),
        (902, -(2**61), "system", " \t\n"),
        (902, 2**61, "", ""),
        (903, 0, "user", make_random_text(905, 60_000)),
        (903, 1, "assistant", make_random_text(906, 60_000) + "?"),
    ]
