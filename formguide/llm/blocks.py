"""Block-level document processing for operators that emit a record per word or per few bytes.

One Spark row per record would take several times the size of the corpus. Instead, each task
processes a block of documents as arrays and shuffles all records for a destination as a single row
with a compressed payload (the ``parcel`` column).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.arrays import mix64, is_run_start
from formguide.llm.texts import BLOCK_BYTES, block_slices
from formguide.runtime import Materialiser, staged

SHUFFLE_SCHEMA = "place long, parcel binary"

# Limit each task's fan-out so that a payload holds the records for this many bytes of text.
_TEXT_BYTES_PER_PAYLOAD = 2048
_MIN_FAN_OUT = 4

_END_OF_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles fixed-schema records to the destination given by their ``to`` field.

    Each record has numeric ``fields`` plus ``text_bytes`` bytes of ``text``. By default, records
    are sent in a single hop. If the number of sending and receiving partitions (``places``) exceeds
    ``fan_out``, they are routed through relays so that payloads stay large at any corpus size.
    """

    fields: list[tuple]
    places: int = 1
    fan_out: int = 1
    text_bytes: int = 0

    @property
    def _dtype(self) -> np.dtype:
        text_field = [("text", np.uint8, (self.text_bytes,))] if self.text_bytes else []
        return np.dtype([("to", np.int64), *self.fields, *text_field])

    def records(self, to: np.ndarray, **fields) -> np.ndarray:
        """Build a structured array from the given fields, zero-filling any others."""
        records = np.zeros(len(to), self._dtype)
        for name, values in {"to": to, **fields}.items():
            records[name] = values
        return records

    def send(self, sender_id: int, records: np.ndarray, hop: int = 1) -> pa.Table:
        """Serialise records into one compressed payload per next-hop destination."""
        targets, num_buckets = records["to"], self.fan_out**hop
        if num_buckets < self.places:
            relay = mix64(np.array([sender_id])) % -(-self.places // num_buckets)
            targets = (relay * num_buckets + mix64(targets) % num_buckets).astype(
                np.int64
            )
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        starts = np.flatnonzero(is_run_start(targets))
        rows = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
        compressor = zstandard.ZstdCompressor(level=1)
        text_offset = records.itemsize - self.text_bytes

        def encode_payload(chunk: np.ndarray) -> bytes:
            # Byte-shuffle the numeric fields so unused high bytes compress away. Text goes in a
            # separate zstd block so that it gets its own entropy coding table.
            frame = compressor.compressobj(chunk.size)
            numeric = frame.compress(chunk[:, :text_offset].T.tobytes()) + frame.flush(
                _END_OF_BLOCK
            )
            return (
                numeric
                + frame.compress(chunk[:, text_offset:].tobytes())
                + frame.flush()
            )

        payloads = [
            encode_payload(rows[start:end])
            for start, end in pairwise([*starts, len(targets)])
        ]
        return pa.table(
            {"place": targets[starts], "parcel": pa.array(payloads, pa.binary())}
        )

    def open(self, payloads: pa.Table) -> np.ndarray:
        """Decompress and deserialise payloads into a single array of records."""
        record_size = self._dtype.itemsize
        decompress = zstandard.ZstdDecompressor().decompress

        def decode_rows(buffer: bytes) -> np.ndarray:
            count = len(buffer) // record_size
            text_offset = record_size - self.text_bytes
            data = np.frombuffer(buffer, np.uint8)
            rows = np.empty((count, record_size), np.uint8)
            rows[:, :text_offset] = (
                data[: count * text_offset].reshape(text_offset, count).T
            )
            rows[:, text_offset:] = data[count * text_offset :].reshape(
                count, self.text_bytes
            )
            return rows

        buffers = [b"", *map(decompress, payloads["parcel"].to_pylist())]
        return np.concatenate([*map(decode_rows, buffers)]).ravel().view(self._dtype)

    def deliver(self, payloads: DataFrame, combine: Callable = np.asarray) -> DataFrame:
        """Route payloads until ``place`` is their destination, applying ``combine`` at relays."""

        def relay(hop: int, partition_id: int, records: np.ndarray) -> pa.Table:
            return self.send(partition_id, combine(records), hop)

        hop = 1
        while self.fan_out**hop < self.places:
            hop += 1
            payloads = self.gather(payloads, partial(relay, hop))
        return payloads

    def gather(
        self, payloads: DataFrame, func: Callable, schema: str = SHUFFLE_SCHEMA
    ) -> DataFrame:
        """Group payloads by ``place`` and apply ``func`` to each key and its decoded records."""

        def process_group(key: tuple, group: pa.Table) -> pa.Table:
            return func(key[0].as_py(), self.open(group))

        return payloads.groupBy("place").applyInArrow(process_group, schema)


def _serialize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def unpacked(block: bytes) -> pa.RecordBatch:
    """Deserialise a stored block into a record batch of documents."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block, options=options).read_next_batch()


class DocumentBlocks:
    """Documents with binary ``text``, stored in the shared directory as similarly sized blocks.

    Blocks follow the input order, so hot keys and duplicates cannot skew their size. They are
    materialised, so every pass sees the same blocks, even after an executor is lost.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        store: Materialiser = staged,
    ):
        blocks = docs.mapInArrow(partial(_serialize_blocks, block_bytes), "rows binary")
        self.table = store(blocks.withColumn("block", F.monotonically_increasing_id()))
        self.count = max(1, self.table.count())
        self.fan_out = max(_MIN_FAN_OUT, block_bytes // _TEXT_BYTES_PER_PAYLOAD)

    def each(
        self, func: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block's id, its rows and its payloads from each side input."""
        channels = range(len(side_inputs))

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, rows in zip(batch["block"], batch["rows"]):
                    yield from func(block.as_py(), unpacked(rows.as_py())).to_batches()

        def process_cogroup(
            key: tuple, block: pa.Table, payloads: pa.Table
        ) -> pa.Table:
            by_channel = [
                payloads.filter(pc.equal(payloads["channel"], i)) for i in channels
            ]
            return func(key[0].as_py(), unpacked(block["rows"][0].as_py()), *by_channel)

        if not side_inputs:
            return self.table.mapInArrow(process_batches, schema)
        tagged = [side_inputs[i].withColumn("channel", F.lit(i)) for i in channels]
        payloads = reduce(DataFrame.unionByName, tagged).groupBy("place")
        # Side inputs derive from this table, so assign new column ids to avoid self-join ambiguity.
        blocks = self.table.toDF(*self.table.columns).groupBy("block")
        return blocks.cogroup(payloads).applyInArrow(process_cogroup, schema)
