"""Detect benchmark contamination in training documents by binary search over suffix arrays.

Each task builds a word-level suffix array for one shard of documents at a time, and queries it with
every suffix of every benchmark item. Suffixes that start with the same window (n-gram) form an
equivalence *class*, which maps to one range in the array. For a prompt shared by M items and
repeated N times in a document, the cost is therefore M + N rather than M * N.

The benchmark is broadcast in parts of bounded size, with one pass over the documents per part.
Only the hits are persisted between passes, and a single-part benchmark requires no shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.llm.arrays import (
    bisect,
    top_k_indices_per_group,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    expand_ranges,
    to_struct_array,
)
from formguide.llm.blocks import DocumentBlocks, unpacked
from formguide.llm.frames import pack_passthrough_columns, unpack_with_results
from formguide.llm.texts import NON_ALPHANUMERIC, Texts, block_slices, apply_text_kernel
from formguide.runtime import staged, temporary_tables

_MATCH_COLUMN_TYPES = {
    "n_words": "long",
    "hits": "array<struct<start: long, length: long>>",
    "matches": "array<struct<start: long, length: long, item_id: string, item_start: long>>",
}

# Used in a shard both as the document separator and for words outside the benchmark vocabulary.
_UNKNOWN_WORD_CODE = 0
# Approximate number of query suffixes to extend per output batch of documents.
_SUFFIXES_AT_ONCE = 1 << 18


def _suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` codes, using prefix doubling.

    Each pass extends the sorted prefixes by packing as many ranks as fit into one integer.
    """
    ranks, prefix_length = codes.astype(np.int64), 1
    while True:
        bits = max(1, int(ranks.max()).bit_length())
        steps = min(63 // bits, -(-depth // prefix_length))
        keys = ranks.copy()
        for step in range(1, steps):
            next_ranks = ranks[step * prefix_length :]
            keys <<= bits
            keys[: len(next_ranks)] |= next_ranks
        prefix_length *= steps
        if prefix_length >= depth:
            return np.argsort(keys)
        ranks = np.unique(keys, return_inverse=True)[1]


class _PrefixRanks:
    """Suffix ranks for prefix lengths 1, 2, 4, ..., up to the first that exceeds ``depth``."""

    def __init__(self, codes: np.ndarray, depth: int):
        self._levels = [codes.astype(np.int32)]
        for level in range(int(depth).bit_length()):
            ranks = self._levels[-1]
            keys = ranks.astype(np.int64) << 32
            next_ranks = ranks[1 << level :]
            keys[: len(next_ranks)] |= next_ranks
            self._levels.append(
                np.unique(keys, return_inverse=True)[1].astype(np.int32)
            )
        self.ranks = self._levels[-1]

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of suffixes."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            lengths += (ranks[left + lengths] == ranks[right + lengths]) << level
        return lengths


def _coverage_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size) for bounds in (starts, starts + lengths)
    )
    return np.cumsum(start_counts - end_counts) > 0


def _extract_runs(
    codes: np.ndarray, mask: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs selected by ``mask``, each ended by ``sentinel``, and their source positions."""
    positions = np.flatnonzero(mask | np.roll(mask, 1))
    return np.where(mask[positions], codes[positions], sentinel), positions


class _Benchmark:
    """A benchmark part, dictionary-encoded as ``codes`` with a ``boundary`` code at item ``edges``."""

    def __init__(self, part: Broadcast, window: int):
        items = pa.concat_batches([*map(unpacked, part.value)])
        words = Texts.of(items["text"]).words(NON_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        self.item_ids = items["item_id"]
        self.vocabulary = encoded.dictionary
        self.window = window
        self.boundary = len(self.vocabulary) + 1
        self.codes, self.edges = words.framed(
            encoded.indices.to_numpy() + 1, self.boundary
        )
        sizes = np.diff(words.offsets)
        item_idx, self._starts = expand_ranges(
            self.edges[:-1] + 1, np.maximum(sizes - window + 1, sizes > 0)
        )
        self._lengths = np.minimum(sizes, window)[item_idx]

    def search(self, shard: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and suffix array range of each window found in the shard."""
        starts, lengths = self._starts, self._lengths
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(suffixes))

        def lower_bound(
            codes: np.ndarray, depth: int, queries: np.ndarray
        ) -> np.ndarray:
            def is_before(query_idx: np.ndarray, probe: np.ndarray) -> np.ndarray:
                return shard[suffixes[probe] + depth] < codes[query_idx]

            return bisect(low[queries], high[queries], is_before)

        for depth in range(self.window):
            queries = np.flatnonzero((low < high) & (depth < lengths))
            target_codes = self.codes[starts[queries] + depth]
            low[queries] = lower_bound(target_codes, depth, queries)
            high[queries] = lower_bound(target_codes + 1, depth, queries)
        found = low < high
        return starts[found], lengths[found], low[found], high[found]


class _Shard:
    """A shard of documents and the positions where each class of benchmark windows occurs."""

    def __init__(self, benchmark: _Benchmark, texts: Texts):
        words = texts.words(NON_ALPHANUMERIC)
        codes = pc.add(pc.index_in(words.values, benchmark.vocabulary), 1).fill_null(
            _UNKNOWN_WORD_CODE
        )
        self.codes, self.edges = words.framed(codes.to_numpy(), _UNKNOWN_WORD_CODE)
        suffixes = _suffix_array(self.codes, benchmark.window)
        queries, lengths, low, high = benchmark.search(self.codes, suffixes)

        by_class = np.lexsort((lengths, low))
        class_starts = np.flatnonzero(is_run_start(low[by_class], lengths[by_class]))
        self.tests = queries[by_class]
        self.test_lengths = lengths[by_class]
        self.class_offsets = np.append(class_starts, len(queries))
        representatives = by_class[class_starts]
        self.classes, ranks = expand_ranges(
            low[representatives], (high - low)[representatives]
        )
        self.places = suffixes[ranks]
        self.docs = self.owners(self.places)
        self.is_hit = _coverage_mask(
            len(self.codes), self.places, lengths[representatives][self.classes]
        )

    def __len__(self) -> int:
        return len(self.edges) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, positions) - 1

    def hits(self) -> pa.Array:
        """Return each document's maximal runs of words covered by matching windows."""
        starts, ends = np.flatnonzero(np.diff(self.is_hit)).reshape(-1, 2).T + 1
        doc_idx = self.owners(starts)
        runs = to_struct_array(
            start=starts - self.edges[doc_idx] - 1, length=ends - starts
        )
        return to_list_array(runs, doc_idx, len(self))


class _LongestMatchFinder:
    """Extends a shard's window matches using a full suffix array of each document's matched words.

    The longest match for a query suffix is adjacent to its insertion point in the array.
    """

    def __init__(self, benchmark: _Benchmark, shard: _Shard):
        self._benchmark, self._shard = benchmark, shard
        is_matched = _coverage_mask(
            len(benchmark.codes), shard.tests, shard.test_lengths
        )
        doc_codes, doc_positions = _extract_runs(
            shard.codes, shard.is_hit, _UNKNOWN_WORD_CODE
        )
        item_codes, item_positions = _extract_runs(
            benchmark.codes, is_matched, benchmark.boundary
        )
        max_length = np.diff(
            np.flatnonzero(item_codes == benchmark.boundary), prepend=-1
        ).max(initial=0)
        self._extensions = _PrefixRanks(
            np.concatenate([doc_codes, item_codes]), max_length
        )
        self._test_suffixes = len(doc_codes) + np.searchsorted(
            item_positions, shard.tests
        )

        suffixes = np.searchsorted(doc_positions, shard.places)
        keys = shard.docs << 32 | self._extensions.ranks[suffixes]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._suffixes = suffixes[order]
        self._places = shard.places[order]
        self._doc_offsets = lengths_to_offsets(
            np.bincount(shard.docs, minlength=len(shard))
        )

    def lots(self) -> Iterator[tuple[slice, pa.Array]]:
        """Yield batches of consecutive documents with each document's longest match per item."""
        shard = self._shard
        docs, classes = np.divmod(np.unique(shard.docs << 32 | shard.classes), 1 << 32)
        sizes = np.diff(shard.class_offsets)[classes]
        query_offsets = lengths_to_offsets(
            np.bincount(docs, sizes, len(shard)).astype(np.int64)
        )
        batch_starts = np.flatnonzero(
            is_run_start(query_offsets[:-1] // _SUFFIXES_AT_ONCE)
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(shard)]):
            pair_slice = slice(*np.searchsorted(docs, [start, end]))
            pair_idx, queries = expand_ranges(
                shard.class_offsets[classes[pair_slice]], sizes[pair_slice]
            )
            doc_idx, matches = self._longest(docs[pair_slice][pair_idx], queries)
            yield slice(start, end), to_list_array(
                matches, doc_idx - start, end - start
            )

    def _longest(
        self, doc_idx: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        suffix = self._test_suffixes[queries]
        edges = self._benchmark.edges
        low = self._doc_offsets[doc_idx]
        high = self._doc_offsets[doc_idx + 1]
        insert_idx = np.searchsorted(
            self._keys, doc_idx << 32 | self._extensions.ranks[suffix]
        )
        neighbours = (
            self._suffixes[np.clip(idx, low, high - 1)]
            for idx in (insert_idx - 1, insert_idx)
        )
        length = np.maximum(
            *(self._extensions.common(suffix, other) for other in neighbours)
        )
        query_starts = self._shard.tests[queries]
        item_idx = np.searchsorted(edges, query_starts) - 1
        best = top_k_indices_per_group(
            1, doc_idx << 32 | item_idx, -length, query_starts
        )

        def is_match(query_idx: np.ndarray, probe: np.ndarray) -> np.ndarray:
            lcp_length = self._extensions.common(
                suffix[best[query_idx]], self._suffixes[probe]
            )
            return lcp_length == length[best[query_idx]]

        range_starts = bisect(
            low[best],
            insert_idx[best],
            lambda query_idx, probe: ~is_match(query_idx, probe),
        )
        start = self._earliest(
            range_starts, bisect(insert_idx[best], high[best], is_match)
        )
        return doc_idx[best], to_struct_array(
            start=start - self._shard.edges[doc_idx[best]] - 1,
            length=length[best],
            item_id=self._benchmark.item_ids.take(item_idx[best]),
            item_start=(query_starts - edges[item_idx] - 1)[best],
        )

    def _earliest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        unique_ranges, inverse = np.unique(starts << 32 | ends, return_inverse=True)
        bounds = np.column_stack(np.divmod(unique_ranges, 1 << 32)).ravel()
        return np.minimum.reduceat(np.append(self._places, 0), bounds)[::2][inverse]


def _match_batches(
    load: Callable[[], _Benchmark], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    benchmark = load()
    for batch in batches:
        for shard_slice in block_slices(batch["text"]):
            shard = _Shard(benchmark, Texts.of(batch["text"][shard_slice]))
            result = batch[shard_slice].drop_columns("text")
            result = result.append_column("n_words", pa.array(np.diff(shard.edges) - 1))
            result = result.append_column("hits", shard.hits())
            for doc_slice, matches in _LongestMatchFinder(benchmark, shard).lots():
                yield result[doc_slice].append_column("matches", matches)


def _with_benchmark_matches(df: DataFrame, load: Callable[[], _Benchmark]) -> DataFrame:
    match_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in _MATCH_COLUMN_TYPES.items()
    }
    return df.mapInArrow(
        partial(_match_batches, load), df.drop("text").withColumns(match_cols).schema
    )


def _is_contaminated(load: Callable[[], _Benchmark]) -> Column:
    def has_matches(benchmark: _Benchmark, texts: Texts) -> pa.Array:
        return pa.array(
            np.bincount(_Shard(benchmark, texts).docs, minlength=len(texts)) > 0
        )

    return apply_text_kernel(
        F.col("text"), lambda: partial(has_matches, load()), "boolean"
    )


def _search_all_but_last_part(
    benchmark: DataFrame,
    window: int,
    part_bytes: int,
    find_hits: Callable[[Callable], DataFrame],
) -> tuple[DataFrame | None, Callable[[], _Benchmark]]:
    """Run ``find_hits`` on every benchmark part except the last.

    Return the persisted hits (None if there is only one part) and a loader for the last part.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    # Add a null item so that an empty benchmark still gets one pass, which computes word counts.
    items_df = items_df.union(spark.sql("SELECT NULL, NULL")).distinct()
    with temporary_tables(spark) as store:
        part, part_size, hit_dfs = [], 0, []
        for row in DocumentBlocks(items_df, part_bytes, store).table.toLocalIterator():
            block_size = unpacked(row.rows).nbytes
            if part and part_size + block_size > part_bytes:
                broadcast_part = spark.sparkContext.broadcast(part)
                hit_dfs.append(
                    store(find_hits(partial(_Benchmark, broadcast_part, window)))
                )
                broadcast_part.destroy()
                part, part_size = [], 0
            part.append(bytes(row.rows))
            part_size += block_size
        prior_hits_df = (
            staged(reduce(DataFrame.union, hit_dfs).distinct()) if hit_dfs else None
        )
    return prior_hits_df, partial(
        _Benchmark, spark.sparkContext.broadcast(part), window
    )


def _document_key() -> Column:
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _count_covered_words(sorted_hits: Column) -> Column:
    def merge_hit(acc: Column, hit: Column) -> Column:
        end = F.greatest(acc.end, hit.start + hit.length)
        word_count = acc.words + end - F.greatest(acc.end, hit.start)
        return F.struct(word_count.alias("words"), end.alias("end"))

    return F.aggregate(
        sorted_hits, F.expr("struct(0L AS words, 0L AS end)"), merge_hit
    ).words


def _best_match_per_item() -> Column:
    sort_key = (
        "struct(m.item_id, -m.length AS shortness, m.item_start, m.start, m AS match)"
    )
    ranked = f"sort_array(transform(matches, m -> {sort_key}))"
    first_per_item = (
        "filter(ranked, (m, i) -> i = 0 OR NOT m.item_id <=> ranked[i - 1].item_id)"
    )
    return F.expr(
        f"sort_array(transform(array({ranked}), ranked -> {first_per_item})[0].match)"
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = 8 << 20,
    keep: list[str] | None = None,
) -> DataFrame:
    """Annotate each document with its matches against a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A match is
    at least ``window`` consecutive words of an item, or all words of a shorter item. The result has
    the ``keep`` columns (all by default) plus the following, which replace same-named columns:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by any match;
    - ``matches``: the longest match per item, as ``start`` and ``length`` in words, ``item_id`` as
      a string and ``item_start``, sorted by those fields. Ties are broken by earliest position in
      the item, then in the document;
    - ``longest_match``: the maximum match length, or 0.

    Null and empty texts have no words in either input, and long texts are searched in full.
    Duplicate documents each get a result, and items sharing an id count as one. Items without an id
    match under a null id. An empty benchmark matches nothing, and empty ``docs`` gives empty
    output. At most ``part_bytes`` of the benchmark, plus one item, are broadcast at a time.
    """

    def find_hits(load: Callable[[], _Benchmark]) -> DataFrame:
        return _with_benchmark_matches(
            docs.select(_document_key().alias("key"), text), load
        ).where("size(hits) > 0")

    text = F.col("text").cast("binary").alias("text")
    prior_hits_df, load_last_part = _search_all_but_last_part(
        benchmark, window, part_bytes, find_hits
    )
    matches_df = _with_benchmark_matches(
        pack_passthrough_columns(docs, keep, key=_document_key(), text=text),
        load_last_part,
    )
    if prior_hits_df is not None:
        array_cols = ("hits", "matches")
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_cols
        )
        matches_df = matches_df.join(
            prior_hits_df.groupBy("key").agg(*agg_exprs), "key", "left"
        ).withColumns(
            {
                name: F.expr(f"coalesce({name} || more_{name}, {name})")
                for name in array_cols
            }
        )
    return unpack_with_results(
        matches_df,
        n_words=F.col("n_words"),
        n_hit=_count_covered_words(F.sort_array("hits")),
        longest_match=F.expr("coalesce(array_max(matches.length), 0L)"),
        matches=_best_match_per_item(),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``find_benchmark_matches`` would not match."""

    def find_hits(load: Callable[[], _Benchmark]) -> DataFrame:
        return docs.where(_is_contaminated(load)).select(_document_key().alias("key"))

    prior_hits_df, load_last_part = _search_all_but_last_part(
        benchmark, window, part_bytes, find_hits
    )
    clean_df = docs.where(~_is_contaminated(load_last_part))
    if prior_hits_df is None:
        return clean_df
    return unpack_with_results(
        pack_passthrough_columns(clean_df, key=_document_key()).join(
            prior_hits_df, "key", "left_anti"
        )
    )
