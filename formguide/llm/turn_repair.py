"""Repair conversations to an optional system turn followed by user/assistant pairs.

A repair is a derivation in a hypergraph. The axioms are the edits allowed for each turn, and the
other items assert that the turns up to a position can reach a given grammar state. Weights are
(cost, edit string) pairs, where the edit string concatenates the edits' one-letter codes. Knuth's
agenda algorithm finds the minimum-weight derivation.

Conversations are split into segments, so no task has to process a long one whole. Each segment of a
long conversation is summarised by its minimum-weight derivations between every pair of states.
These become the axioms of a smaller problem of the same kind, whose solution gives each segment's
start and end states. The solver never reads the turn text.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from formguide.llm.agenda import axioms_used, lightest_derivations
from formguide.llm.conversations import with_turn_positions, with_conversation_key
from formguide.llm.texts import WHITE_SPACE
from formguide.operators.ordered import with_running_total
from formguide.operators.skew import lookup_join
from formguide.runtime import checkpoint, repartition_across_cores, staged

# A state is the initial of the most recent role. Each maps to the role initials allowed next.
_START = "^"
ALLOWED_NEXT_ROLES = {_START: "su", "s": "u", "u": "a", "a": "u"}
_FINAL_STATES = (_START, "a")
_NEW_ROLES = {"u": "user", "a": "assistant"}

_GOAL = "goal"
_EDITS_TYPE = "array<struct<edit: string, role: string, cost: long>>"
_PATH_TYPE = f"array<struct<before: string, after: string, edits: {_EDITS_TYPE}>>"

Weight = tuple[int, str]
# (state before, state after, cost, code in the edit string)
Option = tuple[str, str, int, str]


class _Edit(NamedTuple):
    place: int
    before: str
    after: str
    cost: int
    letter: str


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a turn is free unless it is ``truncated``."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and no cost can be negative."
            )

    def options(self, turn: str) -> Iterator[Option]:
        """Yield the allowed edits for a turn encoded as its role and fault initials."""
        role, fault = turn
        penalty = self.truncated if fault == "t" else 0
        for before, next_roles in ALLOWED_NEXT_ROLES.items():
            yield before, before, self.delete, "D"
            for after in next_roles if fault not in "bd" else ():
                if after == role:
                    yield before, after, penalty, "K"
                elif after in _NEW_ROLES:
                    yield before, after, self.rerole + penalty, "R"


def _combine_weights(so_far: Weight, edit: Weight = (0, "")) -> Weight:
    # A single edit's string starts with a space, which sorts first. This keeps the function
    # superior in Knuth's sense: the result is never less than either argument.
    return so_far[0] + edit[0], so_far[1] + edit[1].lstrip()


@dataclass(frozen=True)
class _SegmentSolver:
    """Solver for one segment, whose steps are either turns or lower-level segment summaries."""

    options: Callable[[str], Iterator[Option]]
    insert_cost: int

    def _chart(self, steps: tuple[str, ...], start_state: str, goals: list) -> dict:
        """Build the chart. Items are ``read`` right after a step, ``padded`` after any inserts."""
        edits, deductions = [], []
        for position in range(len(steps) + 1):
            for before, next_roles in ALLOWED_NEXT_ROLES.items():
                deductions.append(
                    (("padded", position, before), (("read", position, before),))
                )
                edits.append(
                    _Edit(position, before, next_roles[-1], self.insert_cost, "I")
                )
        for position, step in enumerate(steps):
            edits += [_Edit(position, *option) for option in self.options(step)]
        for edit in edits:
            target = (
                ("padded", edit.place)
                if edit.letter == "I"
                else ("read", edit.place + 1)
            )
            deductions.append(
                ((*target, edit.after), (("padded", edit.place, edit.before), edit))
            )
        deductions += [
            (_GOAL, (("padded", len(steps), state),)) for state in _FINAL_STATES
        ]
        axioms = {edit: (edit.cost, f" {edit.letter}") for edit in edits}
        axioms["read", 0, start_state] = (0, "")
        return lightest_derivations(axioms, deductions, _combine_weights, goals)

    def summary(self, steps: tuple[str, ...]) -> str:
        """Summarise the segment as a single JSON-encoded step.

        Edit strings are replaced by their rank, which is safe because none is a prefix of another.
        """
        goals = [("read", len(steps), state) for state in ALLOWED_NEXT_ROLES]
        options = []
        for start_state in ALLOWED_NEXT_ROLES:
            chart = self._chart(steps, start_state, goals)
            reachable = sorted(
                chart.keys() & goals, key=lambda goal: chart[goal].weight[1]
            )
            for rank, goal in enumerate(reachable):
                options.append(
                    (start_state, goal[-1], chart[goal].weight[0], str(rank))
                )
        return json.dumps(options)

    def path(
        self, steps: tuple[str, ...], start: str | None, end: str | None
    ) -> list[dict]:
        """Return the states and edits for each step.

        ``start`` and ``end`` default to the start and final states of a whole conversation.
        """
        goal = ("read", len(steps), end) if end else _GOAL
        path = [{"edits": []} for _ in steps]
        for edit in axioms_used(self._chart(steps, start or _START, [goal]), goal):
            if isinstance(edit, _Edit):
                step = path[min(edit.place, len(steps) - 1)]
                step.update(before=step.get("before", edit.before), after=edit.after)
                role = _NEW_ROLES[edit.after] if edit.letter in "IR" else None
                step["edits"].append((edit.letter, role, edit.cost))
        path[-1]["after"] = end
        return path


def _map_distinct_segments(func: Callable, result_type: str, *columns: str) -> Column:
    """Apply ``func`` once per distinct segment in each batch, since most segments are identical."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batch(segments: pa.Array) -> pa.Array:
        steps, *states = (field.to_pylist() for field in segments.flatten())
        return pa.array([*map(cache(func), map(tuple, steps), *states)], arrow_type)

    return F.arrow_udf(map_batch, result_type).asNondeterministic()(F.struct(*columns))


def _with_derivations(
    steps: DataFrame, solver: _SegmentSolver, max_steps: int, segment_size: int
) -> DataFrame:
    """Add ``before``, ``after`` and ``edits`` columns for the ``step`` at each ``position``."""
    sorted_steps = F.expr(
        "sort_array(collect_list(struct(position, step))).step AS steps"
    )
    keys = ["conversation", "segment"]
    segmented = steps.withColumn("segment", F.expr(f"position DIV {segment_size}"))
    segments = segmented.groupBy(keys).agg(sorted_steps)
    if max_steps > segment_size:
        segments = checkpoint(segments)
        long_convs = segments.where("segment = 1").selectExpr(
            "conversation", "true AS is_long"
        )
        flagged = lookup_join(segments, long_convs, ["conversation"])
        long_df = flagged.where("is_long")
        summary = _map_distinct_segments(solver.summary, "string", "steps")
        summaries = repartition_across_cores(long_df, *keys).select(*keys, summary)
        parent_solver = _SegmentSolver(json.loads, solver.insert_cost)
        states = _with_derivations(
            summaries.toDF(*steps.columns),
            parent_solver,
            -(-max_steps // segment_size),
            segment_size,
        )
        states = states.selectExpr(
            "conversation", "position AS segment", "before", "after"
        )
        long_df = repartition_across_cores(
            long_df.join(checkpoint(states), keys), *keys, "before"
        )
        segments = long_df.unionByName(
            flagged.where("is_long IS NULL"), allowMissingColumns=True
        )
    else:
        segments = segments.selectExpr(
            "*", "string(NULL) AS before", "string(NULL) AS after"
        )
    path = _map_distinct_segments(solver.path, _PATH_TYPE, "steps", "before", "after")
    return segments.select("*", F.posexplode(path)).selectExpr(
        "conversation",
        f"segment * {segment_size} + pos AS position",
        "steps[pos] AS step",
        "col.*",
    )


def _with_turn_faults(turns: DataFrame) -> DataFrame:
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE.decode())), F.lit(1))
    fault = F.when(F.col("last") == "", "blank").when(
        ~F.col("last").isin(*".!?"), "truncated"
    )
    hashes = {"hash": F.xxhash64("role", "text"), "check": F.xxhash64("text", "role")}
    return (
        turns.withColumn("last", last_char)
        .withColumns({"fault": fault, **hashes})
        .drop("last")
    )


def _encode_turns(df: DataFrame) -> DataFrame:
    """Encode each turn as its role and fault initials.

    Duplicates are partially aggregated before the shuffle.
    """
    keys = ["conversation", "hash", "check"]
    first_seen = df.groupBy(keys).agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    turns = df.select(*keys, "position", "role", "fault")
    fault = (
        "if(position > first AND fault IS DISTINCT FROM 'blank', 'duplicate', fault)"
    )
    return lookup_join(turns, first_seen.where("n > 1"), keys).selectExpr(
        "conversation",
        "position",
        f"rpad(role, 1) || left(coalesce({fault}, '-'), 1) AS step",
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 256
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation well-formed or empty, one per row.

    An ``edit`` keeps a turn (``K``), changes its role (``R``), deletes it (``D``), or inserts one
    with empty text (``I``). Cost ties are broken by the lexicographic order of the edit codes. Each
    row also has the ``conv_id``, the source ``turn``, ``source_role`` and ``text``, the resulting
    ``role``, the ``cost``, and the first ``fault`` that applies to the turn:

    - ``blank``: it contains only whitespace. Always deleted.
    - ``duplicate``: its role and text match an earlier turn's by 128-bit hash. Always deleted.
    - ``truncated``: it does not end in ``.``, ``!`` or ``?``.

    ``position`` and ``number`` define the order of edits within a conversation. Roles are matched
    by their initial. A null role or text is treated as empty, and rows with a null id form one
    conversation. Null ``turn`` values sort first, and ties are broken by role and text. Long texts
    are checked in full, other columns are ignored, and empty input gives empty output.
    ``segment_turns`` controls how the work is split and does not affect the result.
    """
    if segment_turns < 2:
        raise ValueError("segment_turns must be at least 2.")
    indexed = staged(_with_turn_faults(with_turn_positions(turns)))
    max_turns = indexed.selectExpr("zeroifnull(max(position)) + 1").first()[0]
    derivations = _with_derivations(
        _encode_turns(indexed),
        _SegmentSolver(costs.options, costs.insert),
        max_turns,
        segment_turns,
    )
    changes = staged(
        derivations.where("edits.edit != array('K')").drop("before", "after")
    )

    keep_sql = (
        f"array(struct('K', NULL, if(fault = 'truncated', {costs.truncated}, 0)))"
    )
    edits = F.posexplode(F.coalesce("edits", F.expr(keep_sql).cast(_EDITS_TYPE))).alias(
        "number", "made"
    )
    edited = indexed.join(changes, ["conversation", "position"], "left").select(
        "*", edits
    )

    def source_expr(expr: str, alias: str, on_insert: str = "NULL") -> str:
        return f"if(made.edit = 'I', {on_insert}, {expr}) AS {alias}"

    return edited.selectExpr(
        "conv_id",
        "position",
        "number",
        "made.edit",
        "made.cost",
        source_expr("if(endswith(step, 'd'), 'duplicate', fault)", "fault"),
        source_expr("turn", "turn"),
        source_expr("role", "source_role"),
        "if(made.edit = 'K', role, made.role) AS role",
        source_expr("text", "text", on_insert="''"),
    )


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Apply ``edits`` and return the repaired conversations, with turns renumbered from 0."""
    remaining = with_conversation_key(edits.where("edit != 'D'"))
    numbered = with_running_total(
        remaining, "conversation", ["position", "number"], F.lit(1), "count"
    )
    return numbered.selectExpr("conv_id", "count - 1 AS turn", "role", "text")
