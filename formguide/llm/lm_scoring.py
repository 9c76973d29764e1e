"""Score documents by their similarity to a target collection relative to the whole corpus.

Implements the cross-entropy difference of Moore and Lewis ("Intelligent Selection of Language Model
Training Data", 2010). Two word n-gram models share the same order, smoothing and vocabulary: one is
trained on the target documents, the other on all documents. Neither model is fully materialized.
Each block of documents looks up the corpus-wide counts of only its own n-grams.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.llm.arrays import distinct_hashes, mix64
from formguide.llm.blocks import SHUFFLE_SCHEMA, DocumentBlocks
from formguide.llm.frames import select_id_and_text
from formguide.llm.tally import DistributedCounter
from formguide.llm.texts import BLOCK_BYTES, WHITE_SPACE, Texts
from formguide.runtime import staged, temporary_tables

_SCORES_SCHEMA = "doc_id long, n_words long, target_loss double, background_loss double"
_BOUNDARY, _UNKNOWN = (
    np.uint64(xxhash.xxh3_64_intdigest(token)) for token in (b"</s>", b"<unk>")
)
_SEPARATORS = WHITE_SPACE + b".,;:"


@dataclass(frozen=True)
class _NgramScorer:
    """Scores a block in three passes: count words, count n-grams, then compute losses."""

    order: int
    min_count: int
    smoothing: float
    tally: DistributedCounter

    @staticmethod
    def _words(batch: pa.RecordBatch):
        words = Texts.of(batch["text"]).words(_SEPARATORS)
        return words, words.hashes(), batch["is_target"].to_numpy(zero_copy_only=False)

    def count_words(self, block_id: int, batch: pa.RecordBatch) -> pa.Table:
        words, hashes, is_target = self._words(batch)
        return self.tally.ask(block_id, hashes, is_target[words.owners()])

    def _grams(
        self, batch: pa.RecordBatch, word_counts: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the n-grams ending at each token (one row per n, from 0), each token's document
        index, and a mask of target n-grams. A document's tokens are its words plus an end token.
        """
        words, hashes, is_target = self._words(batch)
        target_counts = self.tally.totals(
            word_counts, hashes, is_target[words.owners()]
        )[:, 1]
        vocab_hashes = np.where(target_counts >= self.min_count, hashes, _UNKNOWN)
        padded, doc_offsets = words.framed(vocab_hashes, _BOUNDARY)
        tokens = padded[1:]
        ngrams = [np.zeros_like(tokens), tokens]
        for n in range(1, self.order):
            contexts = np.roll(ngrams[-1], 1)
            contexts[doc_offsets[:-1]] = n
            ngrams.append(mix64(~contexts) + tokens)
        doc_idx = np.repeat(np.arange(len(batch)), np.diff(doc_offsets))
        return np.stack(ngrams), doc_idx, np.tile(is_target[doc_idx], len(ngrams))

    def count_grams(
        self, block_id: int, batch: pa.RecordBatch, word_counts: pa.Table
    ) -> pa.Table:
        ngrams, _, is_target = self._grams(batch, word_counts)
        return self.tally.ask(block_id, ngrams.ravel(), is_target)

    def score(
        self,
        vocab_size: int,
        _: int,
        batch: pa.RecordBatch,
        word_counts: pa.Table,
        ngram_counts: pa.Table,
    ) -> pa.Table:
        ngrams, doc_idx, is_target = self._grams(batch, word_counts)
        totals = np.split(
            self.tally.totals(ngram_counts, ngrams.ravel(), is_target), len(ngrams)
        )
        lengths = np.bincount(doc_idx)
        doc_hashes = mix64(doc_idx)
        doc_ends = np.cumsum(lengths)
        # The arrays below have one column per model: background, then target.
        model_mask = np.column_stack(
            [np.ones(len(doc_idx), bool), is_target[: len(doc_idx)]]
        )
        scale = max(1, totals[0][0, 1]) / np.maximum(1, totals[0][0])

        def get_leave_one_out_counts(n: int) -> np.ndarray:
            _, inverse = distinct_hashes(ngrams[n] + doc_hashes)
            return (
                totals[n] - np.bincount(inverse)[inverse, None] * model_mask
            ) * scale

        counts = get_leave_one_out_counts(1)
        boundary_counts = counts[doc_ends - 1]
        total_tokens = (totals[0] - lengths[doc_idx, None] * model_mask) * scale
        probs = (counts + 1) / (total_tokens + vocab_size)
        for n in range(2, self.order + 1):
            context_counts = np.roll(counts, 1, axis=0)
            counts = get_leave_one_out_counts(n)
            context_counts[doc_ends - lengths] = boundary_counts
            probs = (counts + self.smoothing * probs) / (
                context_counts + self.smoothing
            )

        background_loss, target_loss = (
            pa.array(
                np.bincount(doc_idx, -np.log2(model_probs)) / lengths, mask=lengths == 1
            )
            for model_probs in probs.T
        )
        names = ["doc_id", "n_words", "target_loss", "background_loss"]
        return pa.table(
            [batch["doc_id"], lengths - 1, target_loss, background_loss], names
        )


def cross_entropy_difference(
    docs_df: DataFrame,
    is_target: Column,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 1000.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every document against those where ``is_target`` is true. Lower means more similar.

    Returns ``doc_id``, ``n_words``, ``target_loss`` and ``background_loss`` in bits per token, and
    their difference as ``score``. The vocabulary consists of words that occur at least
    ``min_count`` times in the targets; all others map to ``<unk>``. Unigrams use add-one smoothing,
    and each higher order is smoothed towards the next lower with a pseudo-count of ``smoothing``.
    Background counts are scaled down to the target's size. Scoring is leave-one-out: a document's
    own counts are excluded from both models, so target documents get no advantage.

    Text is split on whitespace and ``.,;:``, and ASCII letters are lowercased. Other symbols remain
    part of the word, so markup and noise absent from the targets are penalized.

    Texts that are null or have no words get null losses, and long texts are not truncated. Every
    row is counted and scored, even with a duplicate or null id. A null ``is_target`` is treated as
    false. With no targets, all words are out of vocabulary. Other columns are ignored, and empty
    input returns an empty result.
    """
    if order < 1 or min_count < 1 or smoothing <= 0:
        raise ValueError("order, min_count and smoothing must be positive.")
    labelled_df = select_id_and_text(
        docs_df, is_target.eqNullSafe(True).alias("is_target")
    )
    with temporary_tables(docs_df.sparkSession) as store:
        blocks = DocumentBlocks(labelled_df, block_bytes, store)
        counter = DistributedCounter(blocks, subsets=1)
        scorer = _NgramScorer(order, min_count, smoothing, counter)

        with temporary_tables(docs_df.sparkSession) as scratch_store:
            words_df = scratch_store(blocks.each(scorer.count_words, SHUFFLE_SCHEMA))
            vocab_size = counter.frequent_keys(words_df, min_count) + len(
                [_BOUNDARY, _UNKNOWN]
            )
            word_counts_df = store(counter.answer(words_df))
        ngram_counts_df = store(
            counter.answer(
                blocks.each(scorer.count_grams, SHUFFLE_SCHEMA, word_counts_df)
            )
        )
        score_block = partial(scorer.score, vocab_size)
        losses_df = staged(
            blocks.each(score_block, _SCORES_SCHEMA, word_counts_df, ngram_counts_df)
        )
    return losses_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )
