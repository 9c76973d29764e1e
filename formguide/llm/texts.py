"""Per-task views of a few megabytes of documents, as UTF-8 bytes and as words."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from formguide.llm.arrays import lengths_to_offsets, is_run_start
from formguide.runtime import held_setting

# A task processes about this much text at a time, or one document if that is larger.
BLOCK_BYTES = 4 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with ASCII letters lowercased.

    Text ``i`` contains the words ``values[offsets[i]:offsets[i + 1]]``. ``starts`` and ``ends``
    are byte offsets into the concatenated texts.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        dictionary_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(dictionary_hashes, np.uint64)[encoded.indices.to_numpy()]

    def framed(self, codes: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes with ``boundary`` around each text, and the boundary positions."""
        positions = self.offsets + np.arange(len(self.offsets))
        return np.insert(codes, self.offsets, boundary), positions


@dataclass(frozen=True)
class Texts:
    """Texts concatenated in one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]]

    def column(self) -> pa.Array:
        """Return the texts as a binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def words(self, separators: bytes) -> Words:
        """Split into maximal runs of non-separator bytes. Words never span text boundaries."""
        in_word = np.pad(~self.among(separators), 1)
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        lowercase_words = Texts(
            self.data.lower().translate(None, separators),
            lengths_to_offsets(ends - starts),
        )
        return Words(
            lowercase_words.column(),
            np.searchsorted(starts, self.offsets),
            starts,
            ends,
        )


def block_slices(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split a binary column into similarly sized slices of up to roughly ``block_bytes``."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy() + 1)
    num_blocks = -(-offsets[-1] // block_bytes)
    starts = np.flatnonzero(
        is_run_start(offsets[:-1] * num_blocks // max(1, offsets[-1]))
    )
    return [slice(start, end) for start, end in pairwise([*starts, len(column)])]


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to ``BLOCK_BYTES``, since an executor holds many copies of each batch."""
    return held_setting(spark, _MAX_BATCH_BYTES_CONF, str(BLOCK_BYTES))


def apply_text_kernel(
    text: Column, make_kernel: Callable[[], Callable], data_type: str
) -> Column:
    """Apply a kernel that maps ``Texts`` to an Arrow array to a column, one block at a time.

    ``make_kernel`` is called once per task, so use it for setup such as loading a model.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield pa.concat_arrays(
                [kernel(Texts.of(batch[rows])) for rows in block_slices(batch)]
            )

    # Nondeterministic so that the optimizer does not copy the UDF into a filter and run it twice.
    return F.arrow_udf(apply, data_type).asNondeterministic()(text.cast("binary"))
