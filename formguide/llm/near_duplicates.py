"""Groups of near-duplicate documents, by an exact Jaccard join on word shingles.

Documents with equal shingle sets become one *node*. Nodes that share a signature of
``PrefixFilter`` form a *bucket*, and candidate pairs from the buckets are verified on their whole
sets. A pair that is already connected needs no verifying, which keeps a large group of near copies
linear: a bucket's members are first compared with its most central one, and only what is still
apart after that is compared across groups. A node meets the members of a large group only if all
their tokens together could give it enough overlap.

Documents made of shared boilerplate meet in many buckets without being similar. So a pair is first
screened by two small bitmaps (Sandes et al., "Bitmap filter", 2017), and only what passes is joined
to the whole sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.arrays import mix64, lengths_to_offsets, is_run_start, expand_ranges
from formguide.llm.blocks import SHUFFLE_SCHEMA, DocumentBlocks
from formguide.llm.frames import (
    pack_passthrough_columns,
    select_id_and_text,
    unpack_with_results,
)
from formguide.llm.prefixes import PrefixFilter
from formguide.llm.tally import DistributedCounter
from formguide.llm.texts import BLOCK_BYTES, WHITE_SPACE, Texts, limit_arrow_batch_bytes
from formguide.operators.components import contract_to_stars
from formguide.operators.skew import SkewAwareLookup
from formguide.runtime import Materialiser, staged, temporary_tables

_SETS_SCHEMA = (
    "doc_id long, text_hash long, size long, fingerprint binary, tokens binary, classes binary,"
    " bitmap array<long>"
)
_ENTRIES_SCHEMA = "signature long, node long, size long, reach long"
_AS_OTHER = "struct(node, size, reach, root) AS other"
_CENTRE_PASSES = 2
# From this many nodes on, pooling a group's tokens costs less than meeting its members one by one.
_LARGE_GROUP = 64
_LANE_ENTRIES = 256
_BITMAP_BITS_PER_TOKEN = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents link if their sets of shingles have a Jaccard similarity of ``threshold``.

    Words lie between ASCII white space, with A to Z in lower case. The ``class_limits`` of
    ``PrefixFilter`` divide the work and change no result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    class_limits: tuple[int, ...] = PrefixFilter.class_limits

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive."
            )


@dataclass(frozen=True)
class _SimilarityJoinKernels:
    """The steps that run on arrays inside tasks."""

    shingle_words: int
    prefixes: PrefixFilter
    tally: DistributedCounter

    def _shingle_sets(self, rows: pa.RecordBatch) -> list[np.ndarray]:
        words = Texts.of(rows["text"]).words(WHITE_SPACE)
        hashes = np.pad(words.hashes(), (0, self.shingle_words))
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        owners, starts = expand_ranges(words.offsets[:-1], counts)
        shingles, available = np.zeros(len(starts), np.uint64), lengths[owners]
        for word in range(self.shingle_words):
            shingles = shingles * _HASH_MULTIPLIER + hashes[starts + word] * (
                word < available
            )
        shingles = mix64(shingles)
        ordered = (
            np.sort(shingles[a:b]) for a, b in pairwise(lengths_to_offsets(counts))
        )
        return [each[is_run_start(each)] for each in ordered]

    def count_shingles(self, block: int, rows: pa.RecordBatch) -> pa.Table:
        return self.tally.ask(block, np.concatenate(self._shingle_sets(rows)))

    def order_sets(self, _: int, rows: pa.RecordBatch, counts: pa.Table) -> pa.Table:
        """Each set's shared tokens from rare to frequent; null if too few are shared to link."""
        sets = self._shingle_sets(rows)
        sizes = [len(each) for each in sets]
        totals = self.tally.totals(counts, np.concatenate(sets))[:, 0]
        described = map(
            self._describe, sets, np.split(totals, lengths_to_offsets(sizes)[1:-1])
        )
        columns = map(
            pa.array, zip(*described), [*[pa.binary()] * 3, pa.list_(pa.int64())]
        )
        names = [
            "doc_id",
            "text_hash",
            "size",
            "fingerprint",
            "tokens",
            "classes",
            "bitmap",
        ]
        return pa.table([rows["doc_id"], rows["text_hash"], sizes, *columns], names)

    def _describe(self, tokens: np.ndarray, frequencies: np.ndarray) -> tuple:
        unique = np.count_nonzero(frequencies == 1)
        if not len(tokens) or unique > self.prefixes.may_lack(len(tokens)):
            return None, None, None, None
        order = np.argsort(frequencies, kind="stable")[unique:]
        classes = self.prefixes.classes(frequencies[order]).astype(np.int8)
        fingerprint = xxhash.xxh3_128_digest(tokens)
        return fingerprint, tokens[order].tobytes(), classes.tobytes(), _bitmap(tokens)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                entries = [
                    self._entries(**row) for row in batch.slice(first, 256).to_pylist()
                ]
                names = ["signature", "node", "size", "reach"]
                yield pa.record_batch(list(np.concatenate(entries, axis=1)), names)

    def _entries(
        self, node: int, size: int, tokens: bytes, classes: bytes
    ) -> np.ndarray:
        signatures, reach = self.prefixes.signatures(
            size,
            np.frombuffer(tokens, np.uint64),
            np.frombuffer(classes, np.int8).astype(np.int64),
        )
        return np.stack(
            np.broadcast_arrays(signatures.view(np.int64), node, size, reach)
        )


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    """A power of two of bits, each flipped by every token that hashes to it."""
    bits = max(64, 1 << (_BITMAP_BITS_PER_TOKEN * len(tokens) - 1).bit_length())
    flips = np.bincount(
        (tokens >> np.uint64(32)).astype(np.int64) % bits, minlength=bits
    )
    return np.packbits(flips & 1, bitorder="little").view(np.int64)


def _hamming_distance_sql(one: str, other: str) -> str:
    """SQL for how many tokens, at the least, are in just one of two bitmaps' sets.

    A bitmap that is twice as long as the other is folded in half. If more, it proves nothing.
    """
    words = f"least(size({one}), size({other}))"
    folded = f"coalesce(get({one}, i + {words}), get({other}, i + {words}), 0L)"
    step = f"(bits, i) -> bits + bit_count({one}[i] ^ {other}[i] ^ {folded})"
    counted = f"aggregate(sequence(0, {words} - 1), 0L, {step})"
    return f"if(size({one}) + size({other}) > 3 * {words}, 0L, {counted})"


def _intersection_sizes(these: pa.Array, those: pa.Array) -> pa.Array:
    def overlap(left: pa.Scalar, right: pa.Scalar) -> int:
        both = np.sort(np.frombuffer(left.as_py() + right.as_py(), np.uint64))
        return np.count_nonzero(both[1:] == both[:-1])

    return pa.array(map(overlap, these, those), pa.int64())


class _SimilarityGraph:
    """The stored tables of a join: ``sets`` by document, ``nodes``, and their ``entries``."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilaritySettings,
        block_bytes: int,
        store: Materialiser,
    ):
        hashed = select_id_and_text(docs, F.xxhash64("text").alias("text_hash"))
        blocks = DocumentBlocks(hashed, block_bytes, store)
        self._threshold = Fraction(similarity.threshold).limit_denominator(10**6)
        prefixes = PrefixFilter(self._threshold, similarity.class_limits)
        join = _SimilarityJoinKernels(
            similarity.shingle_words,
            prefixes,
            DistributedCounter(blocks, short_keys=True),
        )
        counts = join.tally.answer(blocks.each(join.count_shingles, SHUFFLE_SCHEMA))
        ordered = blocks.each(join.order_sets, _SETS_SCHEMA, counts)
        self.sets = store(ordered.withColumn("node", F.monotonically_increasing_id()))

        least = [F.min(name).alias(name) for name in ("node", "doc_id")]
        content = ("size", "tokens", "classes", "bitmap")
        same_in_all = [F.any_value(name).alias(name) for name in content]
        equal_sets = self.sets.where("fingerprint IS NOT NULL").groupBy("fingerprint")
        self.nodes = store(equal_sets.agg(*least, *same_in_all))
        signed = self.nodes.drop("fingerprint", "doc_id", "bitmap").mapInArrow(
            join.sign, _ENTRIES_SCHEMA
        )
        self.entries = store(signed).withColumn("root", F.col("node"))
        self._bitmaps = SkewAwareLookup(
            self.nodes.select("node", "size", "bitmap"), ["node"]
        )
        self._store = store

    def screened(self, pairs: DataFrame) -> DataFrame:
        """The distinct pairs of ``node`` and ``other`` whose bitmaps allow them to be similar."""
        pairs = self._store(pairs.distinct().toDF("one", "other"))
        for end in ("one", "other"):
            joined = self._bitmaps.join_to(pairs.withColumn("node", F.col(end))).drop(
                "node"
            )
            pairs = joined.withColumnsRenamed(
                {"size": f"{end}_size", "bitmap": f"{end}_bitmap"}
            )
        part, whole = self._threshold.as_integer_ratio()
        apart = _hamming_distance_sql("one_bitmap", "other_bitmap")
        close = pairs.where(
            f"{apart} * {whole + part} <= (one_size + other_size) * {whole - part}"
        )
        return close.selectExpr("one AS node", "other")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs of ``node`` and ``other`` that are similar enough, with their ``jaccard``."""
        sets = self.nodes.select("node", "size", "tokens")
        others = sets.toDF("other", "other_size", "other_tokens")
        part, whole = self._threshold.as_integer_ratio()
        # Marked so that the optimizer does not copy the call into the filter and run it twice.
        overlap = F.arrow_udf(_intersection_sizes, "long").asNondeterministic()(
            "tokens", "other_tokens"
        )
        return (
            pairs.join(sets, "node")
            .join(others, "other")
            .withColumn("overlap", overlap)
            .withColumn("either", F.expr("size + other_size - overlap"))
            .where(f"overlap * {whole} >= either * {part}")
            .selectExpr("node", "other", "overlap / either AS jaccard")
        )

    def reach_into(
        self, visits: DataFrame, members: DataFrame, store: Materialiser
    ) -> DataFrame:
        """For each ``node`` and ``group`` of ``visits``, the largest member that could be similar.

        A node shares no more tokens with one of the ``members`` than with all of them together.
        """

        def by_token(rows: DataFrame) -> DataFrame:
            token = F.expr(
                "explode(regexp_extract_all(hex(tokens), '.{16}', 0)) AS token"
            )
            sets = rows.select("node", "group").distinct().join(self.nodes, "node")
            return sets.select("node", "group", "size", token)

        pooled = store(by_token(members).select("group", "token").distinct())
        shared = (
            by_token(visits)
            .join(pooled, ["group", "token"])
            .groupBy("node", "group", "size")
        )
        part, whole = self._threshold.as_integer_ratio()
        largest = F.expr(f"count(*) * {part + whole} DIV {part} - size AS pooled_reach")
        return store(shared.agg(largest).drop("size"))


def _filter_candidate_pairs(entries_beside_others: DataFrame) -> DataFrame:
    in_reach = "size <= other.reach AND other.size <= reach AND root != other.root"
    return entries_beside_others.where(in_reach).selectExpr(
        "node", "other.node AS other"
    )


def _multi_group_buckets(entries: DataFrame) -> DataFrame:
    """The buckets that span several groups, each with its most central entry as ``other``."""
    buckets = entries.groupBy("signature").agg(
        F.expr("min(root) != max(root) AS is_open"),
        F.expr("min(size) AS least_size"),
        F.expr("max(reach) AS most_reach"),
        F.expr("max(struct(reach / size AS slack, node, size, reach, root)) AS other"),
    )
    return buckets.where("is_open AND least_size <= most_reach").drop("is_open")


def _pairs_among_small_groups(entries: DataFrame, store: Materialiser) -> DataFrame:
    """Candidates between a bucket's groups. Its largest group is never paired with itself.

    A crowded bucket is split into lanes, each a join key of its own.
    """
    groups = entries.groupBy("signature", "root").count()
    buckets = groups.groupBy("signature").agg(
        F.expr("max(struct(count, root)).root AS largest"),
        F.expr(f"1 + sum(count) DIV {_LANE_ENTRIES} AS lanes"),
    )
    placed = store(entries.join(store(buckets), "signature"))
    in_lanes = placed.withColumn("lane", F.pmod(F.xxhash64("node"), "lanes"))
    every_lane = "explode(sequence(0L, lanes - 1)) AS lane"
    others = placed.where("root != largest").selectExpr(
        "signature", _AS_OTHER, every_lane
    )
    once = "root = largest OR node < other.node"
    return _filter_candidate_pairs(
        in_lanes.join(others, ["signature", "lane"]).where(once)
    )


def _pairs_with_large_groups(
    graph: _SimilarityGraph, entries: DataFrame, store: Materialiser
) -> DataFrame:
    """Candidates between each entry and the groups in its bucket that have more ``weight``.

    An entry first meets such a group as a whole, so two large groups that are merely alike cost
    the sum of their sizes and not the product.
    """
    inside = entries.where("weight > 0").withColumn("group", F.col("root"))
    groups = inside.groupBy("signature", "group").agg(
        F.expr("max(struct(weight, root)) AS standing"),
        F.expr("min(size) AS least_size"),
        F.expr("max(reach) AS most_reach"),
    )
    is_visit = (
        "struct(weight, root) < standing AND least_size <= reach AND size <= most_reach"
    )
    visits = store(entries.join(store(groups), "signature").where(is_visit))
    admitted = (
        visits.join(graph.reach_into(visits, inside, store), ["node", "group"])
        .withColumn("reach", F.least("reach", "pooled_reach"))
        .where("least_size <= reach")
    )
    others = inside.selectExpr("signature", "group", _AS_OTHER)
    return _filter_candidate_pairs(admitted.join(others, ["signature", "group"]))


def _pairs_across_groups(
    graph: _SimilarityGraph, entries: DataFrame, store: Materialiser
) -> DataFrame:
    """Every pair of nodes from two groups that shares a bucket and may be similar."""
    weights = entries.groupBy("root").agg(F.count_distinct("node").alias("weight"))
    large = store(weights.where(F.col("weight") >= _LARGE_GROUP))
    if large.isEmpty():
        return _pairs_among_small_groups(entries, store)
    weighed = entries.join(large, "root", "left").fillna({"weight": 0})
    among_small = _pairs_among_small_groups(weighed.where("weight = 0"), store)
    return among_small.union(_pairs_with_large_groups(graph, weighed, store))


def _with_roots(rows: DataFrame, parents: DataFrame) -> DataFrame:
    joined = rows.join(parents.toDF("node", "parent"), "node", "left")
    return joined.withColumn("root", F.coalesce("parent", "node")).drop("parent")


def _find_connected_components(
    graph: _SimilarityGraph, store: Materialiser
) -> DataFrame:
    """Pairs of a node and the root of its group, for all nodes but the roots.

    Aggregates are stored before they are joined, so that adaptive execution splits hot keys.
    """

    def connected(parents: DataFrame, pairs: DataFrame) -> DataFrame:
        # Stored first, as a task with two Python steps would need two workers at once.
        with limit_arrow_batch_bytes(pairs.sparkSession):
            links = store(graph.verified(graph.screened(pairs)))
        return contract_to_stars(parents.union(links.drop("jaccard")))

    entries = graph.entries
    parents = entries.select("node", "root").limit(0)
    for centre_pass in range(_CENTRE_PASSES + 1):
        buckets = store(_multi_group_buckets(entries))
        if buckets.isEmpty():
            return parents
        members = entries.join(buckets, "signature")
        members = members.where("least_size <= reach AND size <= most_reach")
        if centre_pass < _CENTRE_PASSES:
            parents = connected(parents, _filter_candidate_pairs(members))
            rest = members.where("node != other.node").select(entries.columns)
            entries = store(_with_roots(rest, parents))
    undecided = store(members.select(entries.columns))
    return connected(parents, _pairs_across_groups(graph, undecided, store))


def _component_members(graph: _SimilarityGraph, store: Materialiser) -> DataFrame:
    """Each document's ``doc_id``, ``text_hash``, set ``size`` and the ``root`` of its group."""
    rooted = _with_roots(
        graph.nodes.select("fingerprint", "node"),
        _find_connected_components(graph, store),
    )
    columns = ["doc_id", "text_hash", "size"]
    grouped = graph.sets.join(rooted, "fingerprint").select(*columns, "root")
    return store(
        grouped.union(graph.sets.where("fingerprint IS NULL").select(*columns, "node"))
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """The links themselves: ``doc_id``, a smaller or equal ``other_id``, and their ``jaccard``.

    Documents with equal sets are each paired with the least id among them, which then stands for
    them all. Every link between unequal sets is listed, so n near copies give up to n * n / 2 rows;
    where only the groups matter, ``near_duplicate_groups`` avoids that. Rows without an id or
    without words have no links, and repeated rows count once.
    """
    with temporary_tables(docs.sparkSession) as store:
        graph = _SimilarityGraph(
            docs.where("doc_id IS NOT NULL"), similarity, BLOCK_BYTES, store
        )
        others = graph.entries.selectExpr("signature", _AS_OTHER)
        pairs = _filter_candidate_pairs(
            graph.entries.join(others, "signature").where("node < other.node")
        )
        ids = graph.nodes.select("node", "doc_id", "fingerprint")
        other_ids = ids.toDF("other", "other_id", "fingerprint")
        links = (
            graph.verified(graph.screened(pairs))
            .join(ids, "node")
            .join(other_ids, "other")
        )
        ends = [extreme("doc_id", "other_id") for extreme in (F.greatest, F.least)]
        copies = graph.sets.join(other_ids, "fingerprint").where("doc_id != other_id")
        exact = copies.selectExpr("doc_id", "other_id", "1D AS jaccard").distinct()
        return staged(exact.union(links.select(*ends, "jaccard")))


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """A row per document: ``doc_id``, ``n_shingles`` and its group's least id, ``component_id``.

    A group is all the documents that links reach, and no link is missed. Shingles are compared as
    64-bit hashes.

    A text shorter than a shingle is one shingle. A null or blank text has none and stays alone,
    and a long one is used whole. Every row is a document, even with a repeated or null id; a
    group of null ids only has a null ``component_id``. Other columns are ignored, and no rows give
    no rows. ``block_bytes`` divides the work and changes no result.
    """
    with temporary_tables(docs.sparkSession) as store:
        members = _component_members(
            _SimilarityGraph(docs, similarity, block_bytes, store), store
        )
        names = store(
            members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        )
        named = members.join(names, "root")
        return staged(named.selectExpr("doc_id", "size AS n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """One row of each of the ``near_duplicate_groups``, with all its columns.

    The smallest ``doc_id`` stays, and a null id only if the group has no other. A hash of the text
    settles ties, and of rows with the same id and text any one stays. Texts without words link
    with nothing, so they stay.
    """
    with temporary_tables(docs.sparkSession) as store:
        first = F.expr(
            "min(struct(doc_id IS NULL, struct(doc_id, text_hash) AS key)).key AS key"
        )
        members = _component_members(
            _SimilarityGraph(docs, similarity, BLOCK_BYTES, store), store
        )
        kept = staged(members.groupBy("root").agg(first))
        copies = members.groupBy(F.struct("doc_id", "text_hash").alias("key")).count()
        repeated = staged(copies.where("count > 1").select("key"))
    key = F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)")
    rows = pack_passthrough_columns(docs, key=key).join(kept, "key", "left_semi")
    if repeated.isEmpty():
        return unpack_with_results(rows)
    once = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return unpack_with_results(
        rows.join(repeated, "key", "left_anti").unionByName(once)
    )
