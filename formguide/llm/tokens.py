"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import codecs
import re
import string
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from formguide.llm.arrays import lengths_to_offsets, expand_ranges
from formguide.llm.frames import select_id_and_text
from formguide.llm.texts import Texts, block_slices

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 750_000

# Byte-level BPE: pre-tokens, whose boundaries no token crosses, and symbols for non-printable bytes.
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_PRINTABLE_BYTE_MAP = {
    byte: 256 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_SYMBOLS = "".join(
    chr(_NON_PRINTABLE_BYTE_MAP.get(byte, byte)) for byte in range(256)
)

# The most common kind of pre-token, in UTF-8: a space followed by Latin-1 letters.
_SINGLE_PRETOKEN_PATTERN = re.compile(rb" (?:[A-Za-z]++|\xc3[^\x97\xb7])++")


class _Encoder:
    """A byte-level BPE tokenizer that caches the token ids of each distinct word.

    Byte-level BPE never merges a visible character with following whitespace, or a letter with
    following punctuation, so splitting a text at those boundaries does not change its token ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and not tokenizer.normalizer
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        has_only_tags = all(
            re.fullmatch(r"<\S+>", token.content) and not token.rstrip
            for token in added_tokens
        )
        if (
            not is_plain
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or not has_only_tags
        ):
            raise ValueError(
                "The tokenizer must be a plain byte-level BPE with <tags> added."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Outside the Latin Unicode blocks, regex engines may disagree on what is a letter or a space.
        fallback_patterns = [
            r"[^\t\n -~\xc0-\u024f]",
            *(regex.escape(token.content) for token in added_tokens),
        ]
        self._unusual = regex.compile("|".join(fallback_patterns))
        self._merge = tokenizer.model.tokenize
        added_token_bytes = "".join(token.content for token in added_tokens).encode()
        self._marks = string.punctuation.encode().translate(None, added_token_bytes)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        is_whitespace = texts.among(b" \n\t")
        is_boundary = np.zeros(len(is_whitespace) + 1, bool)
        is_boundary[1:-1] = (
            is_whitespace[1:] & texts.among(bytes(range(0x21, 0x7F)))[:-1]
        )
        is_boundary[1:-1] |= (
            texts.among(self._marks)[1:]
            & texts.among(string.ascii_letters.encode())[:-1]
        )
        # No two-byte character at or above U+00C0 is whitespace.
        is_boundary[2:-1] |= (
            is_whitespace[2:] & texts.among(bytes(range(0xC3, 0xE0)))[:-2]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Texts(texts.data, boundaries).column().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = Texts.of(self._encode_words(distinct_words).take(words.indices))
        offsets = (
            ids.offsets[np.searchsorted(boundaries, texts.offsets)]
            // _TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(ids.data, _TOKEN_ID_DTYPE), offsets

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        cache = self._known
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        encoded = [
            cache.get(word) or cache.setdefault(word, self._ids(word)) for word in words
        ]
        return pa.array(encoded, pa.large_binary())

    def _ids(self, word: bytes) -> bytes:
        # Offset tracking dominates Tokenizer.encode(), so call the model directly for plain words.
        if _SINGLE_PRETOKEN_PATTERN.fullmatch(word):
            ids = self._merged(word)
        elif self._unusual.search(text := word.decode(errors="replace")):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = [
                token_id
                for part in _PRETOKEN_PATTERN.findall(text)
                for token_id in self._merged(part.encode())
            ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merged(self, part: bytes) -> list[int]:
        return [
            token.id
            for token in self._merge(
                codecs.charmap_decode(part, None, _BYTE_SYMBOLS)[0]
            )
        ]


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(definition.value)
    for batch in batches:
        for rows in block_slices(batch["text"]):
            ids, offsets = encoder.encode(Texts.of(batch["text"][rows]))
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            doc_indices, piece_indices = expand_ranges(0, -(-token_counts // capacity))
            ends = (
                (token_counts[doc_indices] - 1) % capacity
                + 1
                + piece_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            packed_ids = Texts(
                ids.tobytes(), lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            ).column()
            columns = [
                batch["doc_id"][rows].take(doc_indices),
                np.int32(piece_indices),
                ends - lengths,
                lengths,
            ]
            yield pa.record_batch(
                [*columns, packed_ids], ["doc_id", "piece", "start", "length", "ids"]
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of at most ``capacity`` ids.

    Only documents longer than ``capacity`` are split, and only the first piece may be short.
    Returns ``doc_id``, a zero-based ``piece``, ``start`` (the token offset in the document),
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. The tokenizer's JSON file is
    read on the driver.

    A null or empty text yields only ``end_id``, and long texts are not truncated. Every row is
    tokenized, even if its id is duplicated or null. Other columns are ignored, and empty input
    gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _Encoder(definition)
    broadcast = docs.sparkSession.sparkContext.broadcast(definition)
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_batches, broadcast, capacity, end_id), _PIECES_SCHEMA
    )
