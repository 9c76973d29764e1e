"""Render conversations as training text that is guaranteed to parse back to the same turns.

A turn containing a template's control tokens could be parsed as several turns, which would leak
user text into the loss mask. To prevent this, the output is parsed with the deterministic grammar

    text := begin? turn*        turn := opener (role separator)? content closer

and compared with its source. Turns that fail this round trip are escaped more aggressively until
all of them match. Characters are escaped as numeric character references such as ``&#60;``. Turns
without a conflict are left unchanged.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from formguide.llm.conversations import with_turn_positions

_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>, n_turns long, n_escaped long"
# Estimated marker overhead per turn, used when splitting a conversation into parts.
_MARKER_BYTES = 32


@dataclass(frozen=True)
class Template:
    """The markers of a chat template. Stripped of outer whitespace, they are its control tokens.

    ``frames`` maps each role with dedicated markers to its opener and closer. All other roles use
    the ``named`` markers and are rendered as opener, role, separator, text, closer.
    """

    begin: str
    frames: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]


# Two public chat formats. The first defines no markers of its own for additional roles.
INSTRUCT = Template(
    begin="<s>",
    frames={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    named=("[ROLE]", "[/ROLE]", "</s>"),
)
CHATML = Template(begin="", frames={}, named=("<|im_start|>", "\n", "<|im_end|>\n"))


class Turn(NamedTuple):
    """A parsed turn: its role and text, its content offsets, and the end offset of its closer."""

    role: str
    text: str
    start: int
    end: int
    closed: int


class ChatGrammar:
    """Renders, parses and escapes conversations for a given template."""

    def __init__(self, template: Template = INSTRUCT):
        self._template = template
        frames = [*template.frames.values(), template.named]
        markers = {template.begin, *chain(*frames)} - {""}
        openers = sorted(
            filter(None, [template.begin, *(frame[0] for frame in frames)])
        )
        if not all(chain(*frames)) or any(
            b.startswith(a) for a, b in pairwise(openers)
        ):
            raise ValueError(
                "No marker of a turn may be empty, and no opener start with another."
            )
        if re.search(r"[&#;\d]", "".join(markers)):
            raise ValueError(
                "Markers cannot hold the characters of escapes: &, #, ; and digits."
            )

        control_patterns = [
            re.escape(marker.strip()) for marker in sorted(markers) if marker.strip()
        ]
        self._control = re.compile("|".join(control_patterns) or "(?!)")
        escapable_chars = "".join(sorted({"&", *"".join(markers)}))
        char_ref_pattern = (
            f"&#({'|'.join(str(ord(char)) for char in escapable_chars)});"
        )
        self._reference = re.compile(char_ref_pattern)
        # Level 1 escapes the first character of ambiguous sequences; level 2, all marker characters.
        self._escapes = [
            re.compile(f"(?={'|'.join([*control_patterns, char_ref_pattern])})."),
            re.compile(f"[{re.escape(escapable_chars)}]"),
        ]

    def unescape(self, content: str) -> str:
        """Decode escaped characters to recover the original text."""
        return self._reference.sub(lambda match: chr(int(match[1])), content)

    def _render(self, role: str, text: str, escape_level: int) -> str:
        def escape(content: str) -> str:
            if not escape_level:
                return content
            return self._escapes[escape_level - 1].sub(
                lambda match: f"&#{ord(match[0])};", content
            )

        if role in self._template.frames:
            opener, closer = self._template.frames[role]
            return opener + escape(text) + closer
        opener, separator, closer = self._template.named
        return opener + escape(role) + separator + escape(text) + closer

    def _content(
        self, text: str, start: int, marker: str
    ) -> tuple[str, int, int, int] | None:
        """Parse up to ``marker``. Return None if it is missing or a control token precedes it."""
        end = text.find(marker, start)
        control_match = self._control.search(text, start)
        if end < 0 or control_match and control_match.start() < end:
            return None
        return self.unescape(text[start:end]), start, end, end + len(marker)

    def _turn_at(self, text: str, start: int) -> Turn | None:
        for role, (opener, closer) in self._template.frames.items():
            if text.startswith(opener, start):
                parsed_content = self._content(text, start + len(opener), closer)
                return parsed_content and Turn(role, *parsed_content)
        opener, separator, closer = self._template.named
        if not text.startswith(opener, start):
            return None
        parsed_role = self._content(text, start + len(opener), separator)
        parsed_content = parsed_role and self._content(text, parsed_role[-1], closer)
        return parsed_content and Turn(parsed_role[0], *parsed_content)

    def parse(self, text: str) -> Iterator[Turn]:
        """Yield the turns of a rendered text. Raise ``ValueError`` if it is malformed."""
        offset = (
            len(self._template.begin) if text.startswith(self._template.begin) else 0
        )
        while offset < len(text):
            turn = self._turn_at(text, offset)
            if turn is None:
                raise ValueError(f"No well-formed turn starts at character {offset}.")
            yield turn
            offset = turn.closed

    def round_trip(
        self, source: Sequence[tuple[str, str]], begins: bool = True
    ) -> tuple[str, list[Turn], int]:
        """Render (role, text) pairs and return the text, parsed turns and escaped turn count.

        Each turn is parsed from its known offset, so a single pass finds all conflicts.
        """
        escape_levels = [0] * len(source)
        while True:
            segments = [self._template.begin if begins else ""]
            segments += [
                self._render(*turn, level) for turn, level in zip(source, escape_levels)
            ]
            text, offsets = "".join(segments), list(accumulate(map(len, segments)))
            turns = [self._turn_at(text, start) for start in offsets[:-1]]
            conflicts = [
                index
                for index, turn in enumerate(turns)
                if not turn
                or turn[:2] != source[index]
                or turn.closed != offsets[index + 1]
            ]
            if not conflicts:
                return text, turns, len(source) - escape_levels.count(0)
            for index in conflicts:
                escape_levels[index] += 1


def format_chats(
    turns: DataFrame,
    template: Template = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    learn_closers: bool = False,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Render conversations as ``conv_id``, ``part``, ``text`` and the loss mask ``loss_spans``.

    Each span gives the ``start`` and exclusive ``end``, in code points, of the content of a turn
    whose role is in ``loss_roles``. It includes the closer if ``learn_closers`` is set. ``n_turns``
    counts the turns in the part and ``n_escaped`` those that needed escaping. A conversation under
    ``part_bytes`` produces one row, flagged ``is_short``. Larger ones are split at turn boundaries;
    concatenate their texts in ``part`` order to reassemble them.

    A null role or text is treated as empty, and rows with a null id form one conversation. Null
    turn numbers sort first, and ties are broken by role and text. Duplicate rows are all rendered,
    and long texts are not truncated. Other columns are ignored. Empty input gives empty output.
    """
    grammar = ChatGrammar(template)
    result_type = to_arrow_type(DataType.fromDDL(_FORMATTED_SCHEMA))

    def render_part(rows: pa.Scalar, part: int) -> tuple:
        source = [(row["role"], row["text"]) for row in rows.as_py()]
        text, parsed_turns, n_escaped = grammar.round_trip(source, begins=part == 0)
        loss_turns = (turn for turn in parsed_turns if turn.role in loss_roles)
        spans = [
            (turn.start, turn.closed if learn_closers else turn.end)
            for turn in loss_turns
        ]
        return text, spans, len(parsed_turns), n_escaped

    def render_batch(sources: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array(map(render_part, sources, parts.to_pylist()), result_type)

    turn_bytes = F.octet_length("role") + F.octet_length("text") + _MARKER_BYTES
    parts_df = (
        with_turn_positions(turns, turn_bytes)
        .groupBy(
            "conversation", "conv_id", F.expr(f"position DIV {part_bytes} AS part")
        )
        .agg(
            F.expr("sort_array(collect_list(struct(position, role, text))) AS source"),
            F.every(F.col("position") + turn_bytes < part_bytes).alias("is_short"),
        )
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each result field.
    render_udf = F.arrow_udf(render_batch, _FORMATTED_SCHEMA).asNondeterministic()
    formatted_df = parts_df.withColumn("formatted", render_udf("source", "part"))
    return formatted_df.select("conv_id", "part", "is_short", "formatted.*")
