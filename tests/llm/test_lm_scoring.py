"""Test cross-entropy difference against leave-one-out n-gram models rebuilt for each document."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from formguide.llm.lm_scoring import cross_entropy_difference
from tests.llm.support import (
    read_input_rows,
    make_edge_case_documents,
    make_random_text,
    table,
)
from tests.support import get_data_dir


def brute_force_losses(docs, is_target, order, smoothing):
    doc_words = [
        re.findall(rb"[^\s.,;:]+", (text or "").encode().lower()) for _, text in docs
    ]
    target_word_counts = Counter(
        word
        for words, in_target in zip(doc_words, is_target)
        if in_target
        for word in words
    )
    vocabulary = {word for word, count in target_word_counts.items() if count >= 2}
    doc_ngrams = []
    for words in doc_words:
        tokens = (
            ["start"] * order
            + [w if w in vocabulary else "unknown" for w in words]
            + ["end"]
        )
        ends = range(order + 1, len(tokens) + 1)
        doc_ngrams.append([tuple(tokens[end - order : end]) for end in ends])
    doc_ngram_counts = [
        Counter(ngram[n:] for ngram in ngrams for n in range(order))
        for ngrams in doc_ngrams
    ]

    def compute_loss(doc_idx, train_mask):
        train_size = sum(
            len(ngrams) for ngrams, in_train in zip(doc_ngrams, train_mask) if in_train
        )
        scale = max(
            1,
            sum(
                len(ngrams)
                for ngrams, in_target in zip(doc_ngrams, is_target)
                if in_target
            ),
        ) / max(1, train_size)
        counts = Counter()
        context_counts = Counter()
        bits = 0
        for other_idx in (
            i for i, in_train in enumerate(train_mask) if in_train and i != doc_idx
        ):
            counts.update(doc_ngram_counts[other_idx])
        for ngram, count in counts.items():
            context_counts[ngram[:-1]] += count
        for ngram in doc_ngrams[doc_idx]:
            prob = (scale * counts[ngram[-1:]] + 1) / (
                scale * context_counts[()] + len(vocabulary) + 2
            )
            for suffix in (ngram[-n:] for n in range(2, order + 1)):
                prob = scale * counts[suffix] + smoothing * prob
                prob /= scale * context_counts[suffix[:-1]] + smoothing
            bits -= math.log2(prob)
        return bits / len(doc_ngrams[doc_idx]) if doc_words[doc_idx] else None

    for doc_idx, (doc_id, _) in enumerate(docs):
        yield doc_id, len(doc_words[doc_idx]), compute_loss(
            doc_idx, is_target
        ), compute_loss(doc_idx, [True] * len(docs))


def round_and_sort(rows):
    rounded_rows = (
        [round(x, 8) if isinstance(x, float) else x for x in row[:4]] for row in rows
    )
    return sorted(rounded_rows, key=repr)


@pytest.mark.parametrize("order, block_bytes", [(2, 1 << 20), (3, 1500)])
def test_losses_match_brute_force_with_edge_case_rows(spark, order, block_bytes):
    docs = [
        (n, make_random_text(n, 5 + 3 * n, ["a", "B", "é"][: 2 + n % 2]))
        for n in range(25)
    ]
    docs += make_edge_case_documents()
    is_target = [doc_id is not None and doc_id % 2 == 1 for doc_id, _ in docs]
    rows = cross_entropy_difference(
        table(spark, docs),
        F.col("doc_id") % 2 == 1,
        order,
        smoothing=3.0,
        block_bytes=block_bytes,
    ).collect()
    assert round_and_sort(rows) == round_and_sort(
        brute_force_losses(docs, is_target, order, 3.0)
    )
    assert all(
        row.score == row.target_loss - row.background_loss
        for row in rows
        if row.n_words
    )


@pytest.mark.parametrize("docs", [[], [(1, "a b a"), (2, None), (3, "b")]])
def test_empty_input_or_no_target_documents(spark, docs):
    rows = cross_entropy_difference(table(spark, docs), F.lit(False)).collect()
    assert round_and_sort(rows) == round_and_sort(
        brute_force_losses(docs, [False] * len(docs), 2, 1000.0)
    )


def test_held_out_documents_in_target_language_score_lower(spark):
    docs_df = spark.read.parquet(f"{get_data_dir('sf0.01')}/documents.parquet")
    scores_df = cross_entropy_difference(
        docs_df, F.expr("lang = 'de' AND doc_id % 2 = 0")
    )
    held_out = scores_df.join(docs_df, "doc_id").where("doc_id % 2 = 1").collect()
    target_lang_scores = np.array([row.score for row in held_out if row.lang == "de"])
    other_lang_scores = np.array([row.score for row in held_out if row.lang != "de"])
    assert np.mean(target_lang_scores[:, None] < other_lang_scores) > 0.98


def test_held_out_high_quality_documents_score_lower_than_low_quality(spark):
    docs_df, labels_df = (
        spark.read.parquet(f"{get_data_dir('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_target = F.expr("quality = 1 AND doc_id % 2 = 0")
    scores_df = cross_entropy_difference(
        docs_df.join(labels_df, "doc_id", "left"), is_target
    )
    held_out = scores_df.join(labels_df, "doc_id").where("doc_id % 2 = 1").collect()
    low_quality_scores, high_quality_scores = (
        np.array([row.score for row in held_out if row.quality == q]) for q in (0, 1)
    )
    assert np.mean(high_quality_scores[:, None] < low_quality_scores) > 0.85


def test_tokenization_keeps_symbols_and_splits_on_clause_punctuation(spark):
    docs = [
        (1, "Go on, go on."),
        (2, "go; on:go on"),
        (3, "go## on | go!! on"),
        (4, "., ;"),
    ]
    rows = cross_entropy_difference(table(spark, docs), F.col("doc_id") == 1).collect()
    assert round_and_sort(rows) == round_and_sort(
        brute_force_losses(docs, [True, False, False, False], 2, 1000.0)
    )
    assert sorted(row[:2] for row in rows) == [(1, 4), (2, 4), (3, 5), (4, 0)]
