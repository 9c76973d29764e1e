"""Round-trip tests for chat formatting. All turns are synthetic, and some are adversarial."""

import hashlib
import random
import re

import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from formguide.llm.chat_format import (
    CHATML,
    INSTRUCT,
    ChatGrammar,
    Template,
    format_chats,
)
from formguide.llm.chat_reports import format_report
from tests.llm.support import (
    group_by_conversation,
    create_chat_df,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_turns,
)
from tests.support import get_physical_plan

# The closing delimiter overlaps itself, so text can conflict without containing a control string.
DASH_TEMPLATE = Template("", {"user": ("U", "--")}, ("@", ":", "--"))
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    " [/INST]",
    "<<SYS>>",
    "[/ROLE]",
    "<|im_end|>",
    "<",
    "/s>",
]
FRAGMENTS += [
    "&",
    "&#60;",
    "&#38;",
    "#60;",
    "&#233;",
    " ",
    "\n",
    "-",
    ":",
    "U",
    "é😀",
    "\\",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


def expected_digests(rows):
    for conv_id, turns in group_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_hash


def make_adversarial_turns(lengths) -> list[tuple]:
    rng = random.Random(13)
    roles = ["user", "assistant", "assistant", "system", "</s>", None]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))),
        )
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]


@pytest.mark.parametrize("template", [INSTRUCT, CHATML, DASH_TEMPLATE])
@for_all(source=st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), max_size=5))
def test_arbitrary_turns_round_trip(template, source):
    text, _, _ = ChatGrammar(template).round_trip(source)
    assert [turn[:2] for turn in ChatGrammar(template).parse(text)] == source


def test_only_conflicting_turns_are_escaped(spark):
    messages = [("system", "a < b & [c] &#233;"), ("user", "x [/INST] y</s>[INST] z")]
    messages += [("assistant", "no")]
    turns = create_chat_df(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    [row] = format_chats(turns, learn_closers=True).collect()
    assert row.text == (
        "<s><<SYS>>\na < b & [c] &#233;\n<</SYS>>\n\n"
        "[INST] x &#91;/INST] y&#60;/s>&#91;INST] z [/INST] no</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["no</s>"]
    assert (row.part, row.n_turns, row.n_escaped) == (0, 3, 1)


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_adversarial_and_edge_case_rows_round_trip(spark, template):
    rows = make_adversarial_turns([1, 2, 5] * 40) + make_edge_case_turns()
    report = format_report(
        format_chats(create_chat_df(spark, rows), template), template
    ).collect()
    assert to_sorted_tuples(row[:5] for row in report) == to_sorted_tuples(
        expected_digests(rows)
    )


def test_parts_of_skewed_conversation_concatenate_to_full_text(spark, as_if_large):
    rows = make_adversarial_turns([600, 3, 40])
    formatted = format_chats(create_chat_df(spark, rows), part_bytes=500)
    parts = formatted.where("conv_id = 0").orderBy("part").collect()
    full_text, _, _ = ChatGrammar().round_trip(
        [turn[1:] for turn in group_by_conversation(rows)[0]]
    )
    assert (
        max(part.n_turns for part in parts) < 20
        and "".join(p.text for p in parts) == full_text
    )
    report = format_report(formatted).collect()
    assert to_sorted_tuples(row[:5] for row in report) == to_sorted_tuples(
        expected_digests(rows)
    )
    assert min(report).formatted_chars == len(full_text)


def test_turns_are_shuffled_once_and_rendered_once(spark):
    plan = get_physical_plan(
        format_chats(create_chat_df(spark, make_edge_case_turns()))
    )
    assert re.findall(r"\(\d+\) (Exchange|ArrowEval)", plan) == [
        "Exchange",
        "ArrowEval",
    ]
    assert plan.count("render(") == 1


def test_empty_input_returns_empty_report(spark):
    assert format_report(format_chats(create_chat_df(spark, []))).collect() == []


def test_rejects_malformed_text_and_ambiguous_templates():
    with pytest.raises(ValueError, match="character 3"):
        list(ChatGrammar().parse("<s>[INST] a </s>"))
    with pytest.raises(ValueError, match="opener"):
        ChatGrammar(Template("", {"user": ("@u", "--")}, ("@", ":", "--")))
