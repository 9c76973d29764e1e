"""Per-conversation repair and formatting reports, with SHA-256 digests of the texts."""

import hashlib
import io
from collections import Counter
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.chat_format import INSTRUCT, ChatGrammar, Template
from formguide.llm.conversations import fold_conversations

REPAIR_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_FORMAT_REPORT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " n_escaped long"
)


def _summarise_edits(edits: Iterator[dict]) -> dict:
    counts = dict.fromkeys(REPAIR_COUNTS, 0)
    audit = io.StringIO()
    digest = hashlib.sha256()
    previous, separator = None, ""
    for edit in edits:
        audit.write(edit["edit"])
        counts["cost"] += edit["cost"]
        if edit["fault"]:
            counts[edit["fault"]] += 1
        if edit["edit"] != "D":
            digest.update(f"{separator}{edit['role']}:{edit['text']}".encode())
            separator = "\n"
        if edit["edit"] != "I":
            if previous:
                transition = previous["source_role"][:1] + edit["source_role"][:1]
                counts["illegal"] += transition not in _VALID_ROLE_TRANSITIONS
            if previous and previous["turn"] is not None:
                counts["gaps"] += max(0, edit["turn"] - previous["turn"] - 1)
            previous = edit
    return {**counts, "audit": audit.getvalue(), "repaired_sha256": digest.hexdigest()}


def repair_report(edits: DataFrame) -> DataFrame:
    """Summarise the edits from ``repair_conversations`` for each conversation.

    Counts skipped turn numbers (``gaps``), each fault type, and invalid role transitions between
    adjacent turns (``illegal``). ``audit`` concatenates the edit codes, and ``repaired_sha256`` is
    the digest of the repaired turns as ``role:text`` lines.
    """
    count_fields = ", ".join(f"{name} long" for name in REPAIR_COUNTS)
    result_ddl = f"{count_fields}, audit string, repaired_sha256 string"
    return fold_conversations(
        edits, ["position", "number"], _summarise_edits, result_ddl
    )


def _summarise_formatted_chat(grammar: ChatGrammar, parts: Iterator[dict]) -> dict:
    counts = Counter(loss_chars=0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        counts.update(formatted_chars=len(part["text"]), n_escaped=part["n_escaped"])
        for turn in grammar.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = grammar.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def format_report(formatted_df: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Re-parse the output of ``format_chats`` and summarise each conversation.

    ``turns_sha256`` is the digest of every role and text, each followed by a newline.
    ``loss_sha256`` is the digest of the unescaped text in the loss spans.
    """
    summarise = partial(_summarise_formatted_chat, ChatGrammar(template))
    return fold_conversations(
        formatted_df, ["part"], summarise, _FORMAT_REPORT_SCHEMA, F.col("is_short")
    )
