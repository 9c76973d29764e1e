"""Detect short licence notices with fuzzy string matching.

A notice that allows k edits is split into k + 1 seeds, so by the pigeonhole principle every
occurrence contains at least one exact seed. A single Aho-Corasick pass finds all seeds, and only
the text around each is verified with the ``regex`` library's fuzzy matching. When notices of
different licences overlap, such as "Lesser General Public License" and "General Public License",
the longest takes precedence.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from formguide.llm.frames import pack_passthrough_columns, unpack_with_results
from formguide.llm.texts import NON_ALPHANUMERIC, Texts, apply_text_kernel

_RESULT_SCHEMA = (
    "n_words long, notices array<struct<word: long, label: string, phrase: string, max_edits: int,"
    " edits: int, similarity: double, start: long, end: long, superseded: boolean>>"
)


@dataclass(frozen=True)
class Notice:
    """A lowercase, single-spaced licence phrase. With ``max_edits=0`` it matches whole words only.

    ``keyword``, if set, must match exactly. Use it for names short enough for edits to replace.
    """

    label: str
    phrase: str
    max_edits: int = 0
    keyword: str | None = None

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` disjoint seeds, as (offset, seed) pairs."""
        num_seeds = self.max_edits + 1
        offsets = [len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)]
        return [(start, self.phrase[start:end]) for start, end in pairwise(offsets)]


# Phrases that identify a licence regardless of context.
KEY_PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Creative Commons conditions that can be added to attribution, mapped to their long forms.
_CC_CONDITIONS = {"nc": "noncommercial", "nd": "noderiv", "sa": "sharealike"}
_CC_COMBINATIONS = ("nc", "nd", "sa", "nc nd", "nc sa")

# SPDX identifiers by label, normalized to space-separated words.
_SPDX_IDENTIFIERS = {
    "agpl": ("agpl 3 0",),
    "apache": ("apache 2 0",),
    "bsd": ("0bsd", "bsd 2 clause", "bsd 3 clause"),
    "epl": ("epl 1 0", "epl 2 0"),
    "gpl": ("gpl 2 0", "gpl 3 0"),
    "isc": ("isc",),
    "lgpl": ("lgpl 2 0", "lgpl 2 1", "lgpl 3 0"),
    "mit": ("mit",),
    "mpl": ("mpl 2 0",),
    "public-domain": ("cc0 1 0", "unlicense"),
}


def _creative_commons_notices() -> Iterator[Notice]:
    for conditions in map(str.split, _CC_COMBINATIONS):
        label = "-".join(["cc-by", *conditions])
        long_form = " ".join(_CC_CONDITIONS[condition] for condition in conditions)
        yield Notice(label, label.replace("-", " "))
        yield Notice(
            label, f"creative commons attribution {long_form}", 2 + len(conditions)
        )


def _spdx_notices() -> Iterator[Notice]:
    """Yield SPDX notices. Single-word identifiers are ambiguous, so they must follow the SPDX tag."""
    for label, identifiers in _SPDX_IDENTIFIERS.items():
        for spdx_id in identifiers:
            yield Notice(
                label,
                spdx_id if " " in spdx_id else f"spdx license identifier {spdx_id}",
            )


# Phrases from the standard notices of common public licences.
NOTICES = (
    *KEY_PHRASES,
    Notice("agpl", "gnu affero general public license", 2),
    Notice("agpl", "affero general public license"),
    Notice("apache", "licensed under the apache license", 3),
    Notice("apache", "apache license version 2 0", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    *_creative_commons_notices(),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("lgpl", "lesser general public license"),
    Notice("lgpl", "library general public license"),
    Notice("mit", "under the mit license", 2, keyword="mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
    *_spdx_notices(),
)


class _Match(NamedTuple):
    start: int
    end: int
    label: str
    phrase: str
    edits: int
    max_edits: int


class _Scanner:
    """Scans texts for licence notices after normalizing them to single-spaced words."""

    def __init__(self, notices: Sequence[Notice], result_type: pa.DataType):
        self._result_type = result_type
        self._seeds = ahocorasick.Automaton()
        for notice in notices:
            for offset, seed in notice.seeds():
                entries = self._seeds.get(seed, [])
                self._seeds.add_word(seed, [*entries, (notice, offset + len(seed))])
        self._seeds.make_automaton()
        self._verified = lru_cache(1 << 16)(self._verify)

    @staticmethod
    def _verify(notice: Notice, snippet: str) -> tuple[int, int, int] | None:
        """Return (edits, start, end) for the match with the fewest edits, or None if none matches."""
        if notice.keyword and notice.keyword not in snippet.split():
            return None
        phrase = regex.escape(notice.phrase)
        whole_word_pattern = f"(?<![^ ]){phrase}(?![^ ])"
        for edits in range(notice.max_edits + 1):
            pattern = (
                f"(?:{phrase}){{e<={edits}}}"
                if notice.max_edits
                else whole_word_pattern
            )
            if match := regex.search(pattern, snippet):
                return edits, *match.span()
        return None

    def _matches(self, text: str) -> set[_Match]:
        spans_by_notice = defaultdict(set)
        for last_idx, entries in self._seeds.iter(text):
            for notice, seed_end in entries:
                start = last_idx + 1 - seed_end
                margin = max(1, notice.max_edits)
                offset = max(0, start - margin)
                end = start + len(notice.phrase) + margin
                if match := self._verified(notice, text[offset:end]):
                    spans_by_notice[notice].add(
                        (match[0], offset + match[1], offset + match[2])
                    )
        matches = set()
        for notice, spans in spans_by_notice.items():
            # Different seeds can match the same occurrence at nearby offsets. Keep only the best.
            covered_starts = set()
            max_shift = 2 * notice.max_edits
            for edits, start, end in sorted(spans):
                if start not in covered_starts:
                    covered_starts.update(
                        range(start - max_shift, start + max_shift + 1)
                    )
                    notice_fields = notice.label, notice.phrase
                    matches.add(
                        _Match(start, end, *notice_fields, edits, notice.max_edits)
                    )
        return matches

    def __call__(self, texts: Texts) -> pa.Array:
        words = texts.words(NON_ALPHANUMERIC)
        word_lists = pa.ListArray.from_arrays(
            words.offsets.astype(np.int32), words.values
        )
        results = []
        for i, normalized in enumerate(pc.binary_join(word_lists, b" ").to_pylist()):
            word_slice = slice(*words.offsets[i : i + 2])
            text = normalized.decode(errors="replace")
            notices = []
            if matches := self._matches(text):
                byte_spans = (
                    np.stack([words.starts[word_slice], words.ends[word_slice]])
                    - texts.offsets[i]
                )
                word_spans = _byte_to_char_offsets(texts[i])[byte_spans]
                notices = _locate_matches(sorted(matches), text, word_spans)
            results.append((word_slice.stop - word_slice.start, notices))
        return pa.array(results, self._result_type)


def _byte_to_char_offsets(data: bytes) -> np.ndarray:
    is_char_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    return np.concatenate([[0], np.cumsum(is_char_start)])


def _find_superseded_matches(matches: list[_Match]) -> set[_Match]:
    """Return matches mostly covered by a longer one of another label. Input must be sorted by start."""
    superseded, overlapping = set(), []
    for match in matches:
        overlapping = [earlier for earlier in overlapping if earlier.end > match.start]
        for other in (
            earlier for earlier in overlapping if earlier.label != match.label
        ):
            weaker = min(other, match, key=lambda m: (len(m.phrase), -m.edits))
            if 2 * (min(other.end, match.end) - match.start) > len(weaker.phrase):
                superseded.add(weaker)
        overlapping.append(match)
    return superseded


def _locate_matches(
    matches: list[_Match], normalized: str, word_spans: np.ndarray
) -> list[tuple]:
    """Map matches in the normalized text to word-aligned spans in the original text."""
    space_offsets = np.flatnonzero(
        np.frombuffer(normalized.encode("utf-32-le"), "<u4") == ord(" ")
    )
    results = []
    superseded = _find_superseded_matches(matches)
    for match in matches:
        first_word, last_word = np.searchsorted(
            space_offsets, [match.start + 1, match.end - 1]
        )
        metrics = match.max_edits, match.edits, 1 - match.edits / len(match.phrase)
        span = word_spans[0, first_word], word_spans[1, last_word]
        results.append(
            (
                first_word,
                match.label,
                match.phrase,
                *metrics,
                *span,
                match in superseded,
            )
        )
    return results


def find_licenses(docs_df: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add each document's ``n_words`` and its matched ``notices``, in order of appearance.

    Matching ignores ASCII case, punctuation and line breaks. An edit is a character insertion,
    deletion or substitution. Each match has its notice's ``label``, ``phrase`` and ``max_edits``,
    its own ``edits`` and ``similarity`` (0 to 1), the index of its first ``word``, and the ``start``
    and exclusive ``end`` of its words in the original text, in code points. A match is
    ``superseded`` if it is part of a more specific notice for another licence.

    Null and empty texts have no words, and long texts are not truncated. Rows are scanned
    independently, regardless of id. All input columns are kept, and the new columns overwrite any
    with the same name. Empty input returns an empty result.
    """
    if not notices or any(
        len(notice.phrase) <= 2 * notice.max_edits for notice in notices
    ):
        raise ValueError(
            "Give at least one notice, each more than twice as long as its edits."
        )
    scanner_factory = partial(
        _Scanner, tuple(notices), to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))
    )
    scanned_df = pack_passthrough_columns(
        docs_df, found=apply_text_kernel(F.col("text"), scanner_factory, _RESULT_SCHEMA)
    )
    return unpack_with_results(
        scanned_df, n_words=F.col("found.n_words"), notices=F.col("found.notices")
    )
