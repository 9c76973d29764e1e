"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from formguide.llm.arrays import mix64
from formguide.llm.near_duplicates import (
    SimilaritySettings,
    _SimilarityGraph,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from formguide.llm.prefixes import PrefixFilter
from tests.llm.support import (
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    table,
)


def brute_force_clusters(docs, shingle_size=5, threshold=Fraction(3, 4)):
    shingle_sets = []
    for _, text in docs:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_label, shingles in zip(docs, labels, shingle_sets):
        member_ids = [
            other_id
            for (other_id, _), label in zip(docs, labels)
            if label == doc_label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = make_random_text(
            rng.randrange(9), rng.randrange(3)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold", [Fraction(numerator, 20) for numerator in (10, 15, 18, 20)]
)
def test_sets_at_threshold_share_a_signature_within_size_bound(threshold):
    rng = np.random.default_rng(0)
    prefix_filter = PrefixFilter(threshold)
    for _ in range(400):
        overlap = int(rng.integers(1, 150))
        union_size = int(overlap / threshold)
        # 0 marks tokens in both sets. The rarest tokens are often unshared, which is the hard case.
        membership = np.concatenate(
            [rng.integers(1, rng.integers(2, 4), union_size - overlap), [0] * overlap]
        )
        membership = rng.permutation(membership) if rng.random() < 0.5 else membership
        tokens = mix64(rng.integers(2**62, size=union_size))
        frequency_classes = np.sort(
            rng.choice([1, 2, 3], union_size, p=rng.dirichlet([0.3] * 3))
        )
        masks = [membership != 1, membership != 2]
        eligible_signatures = []
        for mask, other_mask in zip(masks, reversed(masks)):
            signatures, size_bounds = prefix_filter.signatures(
                int(mask.sum()), tokens[mask], frequency_classes[mask]
            )
            eligible_signatures.append(set(signatures[size_bounds >= other_mask.sum()]))
        assert eligible_signatures[0] & eligible_signatures[1]


def test_frequent_tokens_are_indexed_only_in_combination():
    tokens = mix64(np.arange(1, 201))
    prefix_filter = PrefixFilter(Fraction(3, 4))
    rare_signatures, _ = prefix_filter.signatures(200, tokens, np.full(200, 1))
    frequent_signatures, _ = prefix_filter.signatures(200, tokens, np.full(200, 2))
    assert set(rare_signatures) == set(tokens[:51])
    assert not set(frequent_signatures) & set(tokens) and len(frequent_signatures) < 200


@pytest.mark.parametrize(
    "options", [(), (SimilaritySettings(class_limits=(2, 6)), 8000)]
)
def test_clusters_near_duplicates_transitive_chains_and_edge_case_rows(
    spark, as_if_large, options
):
    rng, texts = random.Random(3), []
    for seed in range(12):
        variants = [make_random_text(seed, rng.choice([6, 30, 120]))]
        for _ in range(14):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randrange(5))
            )
        texts += variants
    chain_words = make_random_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += ["One Two", "one\ttwo\n", "one two three", "É a", "é a"]
    docs = (
        list(zip(rng.sample(range(900), len(texts)), texts))
        + make_edge_case_documents()
    )
    actual = near_duplicate_groups(table(spark, docs), *options).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_clusters(docs))


@pytest.mark.parametrize("large_group", [1, 2, 64])
def test_finds_edges_between_non_central_documents(spark, monkeypatch, large_group):
    monkeypatch.setattr("formguide.llm.near_duplicates._LARGE_GROUP", large_group)
    monkeypatch.setattr("formguide.llm.near_duplicates._LANE_ENTRIES", 8)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(26)]
    docs = [
        (doc_id, " ".join(rng.sample(words, rng.randint(8, 11))))
        for doc_id in range(250)
    ]
    actual = near_duplicate_groups(
        table(spark, docs), SimilaritySettings(1, 0.6)
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_clusters(docs, 1, Fraction(3, 5))
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each pass verifies on their full shingle sets."""
    original_verified = _SimilarityGraph.verified
    pair_counts = []

    def verified_spy(graph, pairs):
        pair_counts.append(pairs.count())
        return original_verified(graph, pairs)

    monkeypatch.setattr(_SimilarityGraph, "verified", verified_spy)
    return pair_counts


def test_bitmap_filter_prunes_dissimilar_pairs_with_shared_paragraphs(spark, compared):
    rng = random.Random(1)
    paragraphs = [make_random_text(seed, 50) for seed in range(40)]
    docs = [(doc_id, "\n".join(rng.sample(paragraphs, 8))) for doc_id in range(500)]
    docs += [
        (500 + doc_id, apply_random_edits(text, rng, doc_id))
        for doc_id, text in docs[:20]
    ]
    actual = near_duplicate_groups(table(spark, docs)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_clusters(docs))
    assert sum(compared) < 100


def test_large_clusters_just_below_threshold_avoid_pairwise_comparison(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(
        _SimilarityGraph, "screened", lambda graph, pairs: pairs.distinct()
    )
    shared_words, *cluster_words = (
        [f"{letter}{n}" for n in range(size)]
        for letter, size in zip("sab", (80, 15, 15))
    )
    doc_words = [[*shared_words, *cluster_words[n % 2], f"edit{n}"] for n in range(300)]
    # Make the words that distinguish the two clusters the most frequent, so no prefix contains them.
    doc_words += [cluster_words[0] + cluster_words[1]] * 300
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(doc_words)]
    actual = near_duplicate_groups(table(spark, docs), SimilaritySettings(1)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_clusters(docs, 1))
    assert {row.component_id for row in actual} == {0, 1, 300}
    assert sum(compared) < 5 * 300


def test_pairs_are_unique_and_exact_duplicates_pair_with_first_occurrence(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(44)]
    word_sets = [frozenset(rng.sample(words, rng.randint(28, 38))) for _ in range(60)]
    docs = [
        (doc_id, " ".join(word_set))
        for doc_id, word_set in enumerate(word_sets + word_sets[:2])
    ]
    expected = [(60, 0, 1.0), (61, 1, 1.0)]
    for (a, set_a), (b, set_b) in combinations(enumerate(word_sets), 2):
        if 4 * len(set_a & set_b) >= 3 * len(set_a | set_b):
            expected.append((b, a, len(set_a & set_b) / len(set_a | set_b)))
    docs_df = table(spark, [*docs, docs[0], docs[60], (None, docs[0][1]), (70, None)])
    actual = similar_pairs(
        docs_df, SimilaritySettings(1, class_limits=(45, 49))
    ).collect()
    assert len(expected) > 50 and to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_similarity_threshold_is_inclusive(spark):
    docs = [(1, "a b c d e f g h"), (2, "a b c d e f g"), (3, "a b c d e f")]
    actual = near_duplicate_groups(table(spark, docs)).collect()
    assert to_sorted_tuples(actual) == [(1, 4, 1), (2, 3, 1), (3, 2, 3)]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, None)]])
def test_input_without_shingles(spark, docs):
    assert to_sorted_tuples(near_duplicate_groups(table(spark, docs)).collect()) == [
        *brute_force_clusters(docs)
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = make_random_text(1, 60)
    text_b = make_random_text(2, 60)
    docs = [
        (None, text_a),
        (7, text_a + " more"),
        (8, text_a),
        (3, text_b),
        (3, text_b),
    ]
    blank_docs = [(4, None), (5, "")]
    actual = drop_near_duplicates(table(spark, docs + blank_docs)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        table(spark, [docs[1], docs[3], *blank_docs]).collect()
    )
