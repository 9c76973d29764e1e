"""Hard negative mining: find rows with a different label that score just below a positive.

Positive and negative mining are both top-k searches within a score range (a *window*). For
positives, the lower bound comes from the anchor's own block; for negatives, the range lies just
below a positive's score. Zone maps prune blocks that cannot score in any of an anchor's windows,
and anchors are routed only to the shards (the ``shelf`` column) that hold the remaining blocks.
The bounds are conservative, so the result is identical to a brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formguide.llm.arrays import top_k_indices_per_group
from formguide.llm.frames import deduplicate_by_key
from formguide.llm.visits import BatchHandler, visit
from formguide.llm.zone_maps import HilbertBlocks, Space, Zones
from formguide.operators.skew import SkewAwareLookup
from formguide.runtime import Materialiser, staged, temporary_tables

_ANCHORS_SCHEMA = "home long, anchor_id long, label long, point array<long>, floor long"
_ROUTES_SCHEMA = "host long, file int, blocks array<long>, lot binary"
_MATCHES_SCHEMA = "anchor_id long, slot long, vec_id long, score long"
_IS_FINITE = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
_SCORE_SENTINEL = 2**62
# Anchors are shuffled in serialized batches and checked against one page of zone maps at a time.
_ANCHORS_PER_BATCH = 1024
_BLOCKS_PER_PAGE = 1024


@dataclass(frozen=True)
class MiningSettings:
    """Hard negative mining settings. Each component ``x`` is quantized to ``floor(scale * x)``.

    A negative is hard if it scores between ``low_percent`` and ``high_percent`` of its positive.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: float = 256.0

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or self.low_percent > self.high_percent
        ):
            raise ValueError(
                "Ask for a positive and a negative at least, in a window low to high."
            )


@dataclass(frozen=True)
class _TopKSearch:
    """Vectorized search for the top ``keep`` rows in each of an anchor's score ``windows``."""

    space: Space
    same_label: bool
    windows: int
    keep: int

    def _anchors(self, payload: bytes) -> np.ndarray:
        bound_fields = [(name, np.int64, (self.windows,)) for name in ("lows", "highs")]
        return np.frombuffer(payload, [*self.space.row_fields, *bound_fields])

    def lots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = np.zeros(len(batch), self._anchors(b"").dtype)
            anchors["vec_id"], anchors["label"] = batch["anchor_id"], batch["label"]
            anchors["point"] = self.space.matrix(batch["point"])
            # Unused windows default to the empty range [1, 0].
            is_used = (
                np.arange(self.windows)
                < batch["lows"].value_lengths().to_numpy()[:, None]
            )
            anchors["lows"] = 1
            for bound in ("lows", "highs"):
                anchors[bound][is_used] = batch[bound].flatten()
            for start in range(0, len(anchors), _ANCHORS_PER_BATCH):
                yield pa.record_batch(
                    {"lot": [anchors[start : start + _ANCHORS_PER_BATCH].tobytes()]}
                )

    def must_read(self, anchors: np.ndarray, zones: Zones) -> np.ndarray:
        """Return an anchor-by-block mask of the blocks that may contain a match."""
        min_scores, max_scores = zones.score_bounds(
            anchors["point"].astype(self.space.exact_type)
        )
        overlaps = np.zeros(min_scores.shape, bool)
        for low, high in zip(
            anchors["lows"].T[:, :, None], anchors["highs"].T[:, :, None]
        ):
            overlaps |= (low <= high) & (low <= max_scores) & (min_scores <= high)
        label = anchors["label"][:, None]
        if self.same_label:
            return (
                overlaps & (zones.least_labels <= label) & (label <= zones.most_labels)
            )
        return overlaps & ((zones.least_labels != label) | (zones.most_labels != label))

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the target shards, with their blocks and anchors, per anchor batch and page."""
        for batch in batches:
            for payload, locations, zones in zip(
                batch["lot"], batch["places"], batch["zones"]
            ):
                anchors = self._anchors(payload.as_py())
                scan_mask = self.must_read(anchors, Zones.of(zones.values, self.space))
                shards, files, blocks = locations.values.to_numpy().reshape(-1, 3).T
                needs_scan = scan_mask.any(axis=0)
                shard_masks = [
                    needs_scan & (shards == shard)
                    for shard in np.unique(shards[needs_scan])
                ]
                routes = {
                    "host": [shards[mask][0] for mask in shard_masks],
                    "file": np.int32([files[mask][0] for mask in shard_masks]),
                    "blocks": [blocks[mask] for mask in shard_masks],
                    "lot": [
                        anchors[scan_mask[:, mask].any(axis=1)].tobytes()
                        for mask in shard_masks
                    ],
                }
                if shard_masks:
                    yield pa.record_batch(routes)

    def _hits(self, anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (anchor index, window index, id, score) arrays for a block's in-window rows."""
        dtype = self.space.exact_type
        scores = anchors["point"].astype(dtype) @ rows["point"].T.astype(dtype)
        lows, highs = anchors["lows"], anchors["highs"]
        min_scores = lows.min(
            axis=1, keepdims=True, where=lows <= highs, initial=_SCORE_SENTINEL
        )
        anchor_idx, row_idx = np.nonzero(scores >= min_scores)
        score = scores[anchor_idx, row_idx].astype(np.int64)
        ids = rows["vec_id"][row_idx]
        is_eligible = (
            anchors["label"][anchor_idx] == rows["label"][row_idx]
        ) == self.same_label
        is_eligible &= anchors["vec_id"][anchor_idx] != ids
        in_window = (lows[anchor_idx] <= score[:, None]) & (
            score[:, None] <= highs[anchor_idx]
        )
        hit_idx, window_idx = np.nonzero(in_window & is_eligible[:, None])
        return anchor_idx[hit_idx], window_idx, ids[hit_idx], score[hit_idx]

    def open_shelf(self, shard: pa.RecordBatch) -> BatchHandler:
        zones = (Zones.of(zone.values, self.space) for zone in shard["zone"])
        return partial(
            self._read, [*zip(map(self.space.rows, shard["rows"].to_pylist()), zones)]
        )

    def _best(
        self, anchors: np.ndarray, blocks: list[tuple[np.ndarray, Zones]]
    ) -> np.ndarray:
        """Return each window's top k as (flat window index, -score, id) columns, best first."""
        top_k = np.zeros((3, 0), np.int64)
        for rows, zone in blocks:
            # Once a window has k matches, raise its lower bound to the score needed to displace the
            # k-th, so that blocks of duplicate vectors are pruned early.
            rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            full_windows, negated_scores, kth_ids = top_k[:, rank == self.keep - 1]
            loses_ties = kth_ids < rows["vec_id"].min()
            anchors["lows"][np.divmod(full_windows, self.windows)] = (
                loses_ties - negated_scores
            )

            active_idx = np.flatnonzero(self.must_read(anchors, zone))
            anchor_idx, window_idx, ids, scores = self._hits(anchors[active_idx], rows)
            top_k = np.hstack(
                [
                    top_k,
                    [active_idx[anchor_idx] * self.windows + window_idx, -scores, ids],
                ]
            )
            top_k = top_k[:, top_k_indices_per_group(self.keep, *top_k)]
        return top_k

    def _read(self, blocks: list, requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        all_anchors = self._anchors(b"".join(requests["lot"].to_pylist()))
        for anchors in np.array_split(
            all_anchors.copy(), -(-len(all_anchors) // _ANCHORS_PER_BATCH)
        ):
            top_k = self._best(anchors, blocks)
            anchor_idx, window_idx = np.divmod(top_k[0], self.windows)
            columns = [anchors["vec_id"][anchor_idx], window_idx, top_k[2], -top_k[1]]
            yield pa.record_batch(columns, ["anchor_id", "slot", "vec_id", "score"])


def _extract_anchors(
    space: Space, positives: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Yield anchors with ``floor``, a lower bound on their positives' scores from their own block."""
    for batch in batches:
        block_results = []
        for block_id, payload in zip(
            batch["block"].to_pylist(), batch["rows"].to_pylist()
        ):
            rows = space.rows(payload)
            anchors = rows[rows["marked"]]
            scores = anchors["point"].astype(np.int64) @ rows["point"].T.astype(
                np.int64
            )
            is_positive = anchors["label"][:, None] == rows["label"]
            is_positive &= anchors["vec_id"][:, None] != rows["vec_id"]
            sorted_scores = np.sort(np.where(is_positive, scores, -_SCORE_SENTINEL))
            block_results.append(
                (
                    np.full(len(anchors), block_id),
                    anchors,
                    sorted_scores[:, -positives:][:, 0],
                )
            )
        block_ids, anchors, min_scores = map(np.concatenate, zip(*block_results))
        points = pa.array(list(anchors["point"].astype(np.int64)), pa.list_(pa.int64()))
        columns = [
            block_ids,
            anchors["vec_id"].copy(),
            anchors["label"].copy(),
            points,
            min_scores,
        ]
        yield pa.record_batch(columns, ["home", "anchor_id", "label", "point", "floor"])


class _CandidateIndex:
    """Search index of materialized vector blocks and their zone maps, grouped into pages."""

    def __init__(self, points_df: DataFrame, block_rows: int, store: Materialiser):
        self.blocks = HilbertBlocks(points_df, block_rows, store)
        self._store = store
        self._page_count = 1 + self.blocks.count // _BLOCKS_PER_PAGE
        page = F.pmod(F.hash("shelf"), F.lit(self._page_count)).alias("page")
        zone_maps = F.expr(
            "collect_list(struct(array(shelf, file, block) AS place, zone)) AS maps"
        )
        pages_df = self.blocks.table.groupBy(page).agg(zone_maps)
        select_exprs = [
            "page",
            "flatten(maps.place) AS places",
            "flatten(maps.zone) AS zones",
        ]
        self._pages = SkewAwareLookup(pages_df.selectExpr(*select_exprs), ["page"])

    def routes(self, anchors_df: DataFrame, search: _TopKSearch) -> DataFrame:
        """Return the target shards and the ``blocks`` to scan for each anchor batch."""
        # Batch anchors that are close on the Hilbert curve, since they scan mostly the same blocks.
        clustered_df = anchors_df.repartition("home").sortWithinPartitions("home")
        batches_df = self._store(clustered_df.mapInArrow(search.lots, "lot binary"))
        paged_df = batches_df.withColumn(
            "page", F.expr(f"explode(sequence(0, {self._page_count - 1}))")
        )
        joined_df = self._pages.join_to(paged_df).where("zones IS NOT NULL")
        return self._store(joined_df.mapInArrow(search.route, _ROUTES_SCHEMA))

    def best(self, anchors_df: DataFrame, search: _TopKSearch) -> DataFrame:
        """Return the top k rows, with ``rank``, per ``slot`` of the anchors' ``lows`` and ``highs``."""
        routes_df = self.routes(anchors_df, search)
        required_blocks_df = self._store(
            routes_df.selectExpr("file", "explode(blocks) AS block").distinct()
        )
        shards_df = self.blocks.read(required_blocks_df).selectExpr(
            "shelf AS host", "rows", "zone"
        )
        requests_df = routes_df.select("host", "lot")
        matches_df = visit(
            shards_df,
            requests_df,
            self.blocks.shelves,
            search.open_shelf,
            _MATCHES_SCHEMA,
        )
        rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked_df = matches_df.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.where(F.col("rank") <= search.keep)


def _quantize_vectors(
    vectors_df: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    valid_df = (
        vectors_df.where("vec_id IS NOT NULL AND label IS NOT NULL")
        .select(
            F.col("vec_id").cast("long"),
            "label",
            F.col("embedding").cast("array<double>").alias("vector"),
            is_anchor.eqNullSafe(True).alias("marked"),
        )
        .where(_IS_FINITE)
    )
    point = F.transform("vector", lambda component: F.floor(scale * component)).alias(
        "point"
    )
    label = F.xxhash64("label").alias("label")
    return deduplicate_by_key(valid_df, "vec_id").select(
        "vec_id", label, point, "marked"
    )


def _percent_of_score_sql(score_col: str, percent: int, round_func: str) -> str:
    return f"bigint({round_func}(cast({score_col} AS decimal(20)) * {percent} / 100))"


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    block_rows: int = 256,
) -> DataFrame:
    """Mine training triplets from a table of ``vec_id``, ``embedding`` and ``label``.

    Rows are ranked by their integer inner product with the anchor, descending, with ties broken by
    the smaller id. An anchor's positives are the top other rows with its label. Each positive is
    paired with the top rows of a different label in the score range given by ``settings``. Returns
    ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Positives with no negatives, such as those scoring
    below 0, are omitted.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the one that sorts first. Short or empty vectors are zero-padded.
    Labels may have any type and are compared as 64-bit hashes. Other columns are ignored, and empty
    input returns an empty result. ``block_rows`` sets the block size and does not affect the result.
    """
    with temporary_tables(vectors_df.sparkSession) as store:
        index = _CandidateIndex(
            _quantize_vectors(vectors_df, is_anchor, settings.scale), block_rows, store
        )
        space = index.blocks.space
        blocks_df = index.blocks.table.select("block", "rows")
        anchors_df = store(
            blocks_df.mapInArrow(
                partial(_extract_anchors, space, settings.positives), _ANCHORS_SCHEMA
            )
        )

        positive_bounds = {"lows": F.array("floor"), "highs": F.lit([_SCORE_SENTINEL])}
        positive_search = _TopKSearch(
            space, same_label=True, windows=1, keep=settings.positives
        )
        positives_df = store(
            index.best(
                anchors_df.withColumns(positive_bounds), positive_search
            ).selectExpr(
                "anchor_id",
                "rank - 1L AS slot",
                "vec_id AS positive_id",
                "score AS positive_score",
            )
        )

        low = _percent_of_score_sql("positive_score", settings.low_percent, "ceil")
        high = _percent_of_score_sql("positive_score", settings.high_percent, "floor")
        negative_bounds = F.expr(
            f"sort_array(collect_list(struct(slot, {low} AS low, {high} AS high)))"
        )
        windows_df = positives_df.groupBy("anchor_id").agg(
            negative_bounds.low.alias("lows"), negative_bounds.high.alias("highs")
        )
        negative_search = _TopKSearch(
            space, same_label=False, windows=settings.positives, keep=settings.negatives
        )
        negatives_df = index.best(
            anchors_df.join(windows_df, "anchor_id"), negative_search
        )
        return staged(
            negatives_df.join(positives_df, ["anchor_id", "slot"]).selectExpr(
                "anchor_id",
                "positive_id",
                "rank",
                "vec_id AS negative_id",
                "positive_score",
                "score AS negative_score",
            )
        )
