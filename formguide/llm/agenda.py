"""Lightest derivations (Knuth, "A generalization of Dijkstra's algorithm", 1977)."""

import heapq
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterator, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple

Item = Hashable
Deduction = tuple[Item, tuple[Item, ...]]


class Derivation(NamedTuple):
    """An item's minimum weight and the premises it is derived from (empty for an axiom)."""

    weight: Any
    premises: tuple[Item, ...]


def lightest_derivations(
    axioms: Mapping[Item, Any],
    deductions: Sequence[Deduction],
    combine: Callable[..., Any],
    goals: Collection[Item],
) -> dict[Item, Derivation]:
    """Finalise items by increasing weight until all ``goals`` are derived or the agenda is empty.

    Each deduction is a ``(conclusion, premises)`` rule. ``combine`` computes the conclusion's
    weight from the premise weights and must be *superior*: monotone in each argument and never less
    than any of them. This guarantees that an item's weight is minimal when it is first popped.
    """
    rules_by_premise = defaultdict(list)
    for rule_id, (_, premises) in enumerate(deductions):
        for premise in premises:
            rules_by_premise[premise].append(rule_id)
    pending_counts = [len(premises) for _, premises in deductions]
    tiebreaker = count()
    remaining_goals = set(goals)
    chart = {}
    agenda = sorted(
        (weight, next(tiebreaker), item, ()) for item, weight in axioms.items()
    )

    while agenda and remaining_goals:
        weight, _, item, premises = heapq.heappop(agenda)
        if item in chart:
            continue
        chart[item] = Derivation(weight, premises)
        remaining_goals.discard(item)
        for rule_id in rules_by_premise[item]:
            pending_counts[rule_id] -= 1
            conclusion, premises = deductions[rule_id]
            if not pending_counts[rule_id] and conclusion not in chart:
                weight = combine(*[chart[premise].weight for premise in premises])
                heapq.heappush(agenda, (weight, next(tiebreaker), conclusion, premises))
    return chart


def axioms_used(chart: Mapping[Item, Derivation], goal: Item) -> Iterator[Item]:
    """Yield the axioms of a goal's lightest derivation, from left to right."""
    stack = [goal]
    while stack:
        item = stack.pop()
        stack.extend(reversed(chart[item].premises))
        if not chart[item].premises:
            yield item
