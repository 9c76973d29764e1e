"""Test conversation repair against a search of all edit sequences. All turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise

import pytest

from formguide.llm.agenda import axioms_used, lightest_derivations
from formguide.llm.chat_reports import repair_report
from formguide.llm.turn_repair import EditCosts, repair_conversations, repaired_turns
from tests.llm.support import (
    group_by_conversation,
    create_chat_df,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_turns,
)


def find_turn_violations(turns) -> list[str | None]:
    violations = []
    for turn_idx, (_, role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in [turn[1:] for turn in turns[:turn_idx]],
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next(
                (violation for violation, detected in checks.items() if detected), None
            )
        )
    return violations


def find_min_cost_repair(turns, costs) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit script and repaired turns, memoizing equivalent role prefixes."""
    violations = find_turn_violations(turns)

    @cache
    def search(turn_idx: int, roles: str, consecutive_inserts: int) -> tuple | None:
        if not re.fullmatch("s?(ua)*u?", roles):
            return None
        edits = [
            ("I", costs.insert, (role, ""))
            for role in ("user", "assistant")
            if consecutive_inserts < 3
        ]
        if turn_idx < len(turns):
            (_, role, text), truncation_cost = turns[turn_idx], costs.truncated * (
                violations[turn_idx] == "truncated"
            )
            edits.append(("D", costs.delete, None))
            if violations[turn_idx] not in ("blank", "duplicate"):
                edits.append(("K", truncation_cost, (role or "?", text)))
                edits += [
                    ("R", costs.rerole + truncation_cost, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        candidates = (
            [(0, "", ())]
            if turn_idx == len(turns) and re.fullmatch("(s?(ua)+)?", roles)
            else []
        )
        for op, cost, turn in edits:
            next_roles = (roles + (turn[0][0] if turn else "")).replace("uaua", "ua")
            if suffix_repair := search(
                turn_idx + (op != "I"),
                next_roles,
                (consecutive_inserts + 1) * (op == "I"),
            ):
                candidates.append(
                    (
                        cost + suffix_repair[0],
                        op + suffix_repair[1],
                        (*filter(None, [turn]), *suffix_repair[2]),
                    )
                )
        return min(candidates, default=None)

    return search(0, "", 0)


def repair_turns_brute_force(rows, costs=EditCosts()):
    for conv_id, turns in group_by_conversation(rows).items():
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        num_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_turn_violations(turns).count, ("blank", "duplicate", "truncated")
        )
        num_invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, edit_script, repaired = find_min_cost_repair(turns, costs)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, num_missing_turns, *violation_counts, num_invalid_transitions, cost, edit_script, digest


def generate_malformed_conversations(lengths) -> list[tuple]:
    rng = random.Random(12)
    roles = ["user", "assistant"] * 3 + ["system", "tool"]
    return [
        (conv_id, turn + turn // 4, rng.choice(roles), text)
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
        for text in rng.choices(
            ["", "Again.", f"Cut {turn}", f"Turn {turn}!"], [1, 1, 2, 6]
        )
    ]


def test_short_conversations_and_edge_case_rows(spark):
    rows = (
        generate_malformed_conversations([1, 2, 3, 4, 5, 6, 7, 9] * 60)
        + make_edge_case_turns()
    )
    actual = repair_report(repair_conversations(create_chat_df(spark, rows))).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(repair_turns_brute_force(rows))


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, 0)])
def test_skewed_conversation_is_repaired_in_hierarchical_segments(
    spark, as_if_large, costs
):
    rows = generate_malformed_conversations([150, 37, 36, 7, 6, 1] + [13] * 12)
    actual = repair_report(
        repair_conversations(create_chat_df(spark, rows), costs, 6)
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        repair_turns_brute_force(rows, costs)
    )


def test_edits_and_repaired_turns_match_worked_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello!"),
    ]
    rows = [
        (1, turn, *message)
        for turn, message in enumerate([*messages, ("user", "Bye, I")])
    ]
    edits_df = repair_conversations(create_chat_df(spark, rows), EditCosts(delete=4))
    actual_edits = (
        edits_df.orderBy("position", "number")
        .select("edit", "cost", "fault", "turn")
        .collect()
    )
    assert actual_edits == [
        ("K", 0, None, 0),
        ("K", 0, None, 1),
        ("D", 4, "duplicate", 2),
        ("I", 2, None, None),
        ("K", 0, None, 3),
        ("R", 3, "truncated", 4),
    ]
    expected_turns = [
        *messages[:2],
        ("assistant", ""),
        messages[3],
        ("assistant", "Bye, I"),
    ]
    assert sorted(repaired_turns(edits_df).collect()) == [
        (1, n, *t) for n, t in enumerate(expected_turns)
    ]


def test_empty_input(spark):
    assert (
        repair_report(repair_conversations(create_chat_df(spark, []))).collect() == []
    )


def test_agenda_search_stops_at_goal_without_expanding_higher_weight_items():
    deductions = [("goal", ("heavy",)), ("pair", ("a", "b")), ("goal", ("pair", "a"))]
    axioms = {"a": 1, "b": 2, "heavy": 9}
    chart = lightest_derivations(
        axioms, deductions, lambda *weights: sum(weights), ["goal"]
    )
    assert chart["goal"].weight == 4 and "heavy" not in chart
    assert list(axioms_used(chart, "goal")) == ["a", "b", "a"]
