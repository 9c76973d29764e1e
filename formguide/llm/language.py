"""Bayesian language identification from a document's text, URL and declared language tag.

A naive Bayes model over byte trigrams provides the text likelihood. The URL provides the prior:
the language distribution of the document's host, smoothed hierarchically towards its domain, its
suffix and the whole corpus. The language tag declared in the markup provides a second likelihood.
Distributions are estimated from the corpus by aggregating the other documents' text-only
probabilities (soft votes), so a tag that most pages set incorrectly carries little weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.llm.frames import pack_passthrough_columns, unpack_with_results
from formguide.llm.texts import (
    Texts,
    block_slices,
    apply_text_kernel,
    limit_arrow_batch_bytes,
)
from formguide.operators.skew import SkewAwareLookup, lookup_join
from formguide.runtime import checkpoint, create_small_df, staged

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# Smoothing: the fraction of each language's probability mass spread uniformly over all features.
_NOISE = 0.02
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_LEVELS = ("corpus", "suffix", "domain", "host")


def _hash_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the trigrams centred on each letter byte, and per-text offsets into them."""
    letters = np.frombuffer(texts.data.translate(_LETTERS), np.uint8)
    padded = np.insert(letters, [*texts.offsets, len(letters)], 32)
    positions = np.flatnonzero(padded != 32)
    windows = np.ndarray(max(0, len(padded) - 3), "<u4", padded, strides=1)[
        positions - 1
    ]
    features = (windows << 8) * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    return features, np.searchsorted(
        positions, texts.offsets + np.arange(len(texts) + 1)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            column = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = sum(
                np.bincount(
                    _hash_trigrams(Texts.of(column[block]))[0], minlength=_FEATURES
                )
                for block in block_slices(column)
            )
            feature_ids = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(feature_ids)),
                feature_ids,
                counts[feature_ids],
            ]
            yield pa.record_batch(columns, ["lang", "feature", "count"])


@dataclass(frozen=True)
class TextModel:
    """Trigram log probabilities per language. The first entry, ``UNDETERMINED``, is uniform."""

    languages: list[str]
    log_chances: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_languages: int = 256) -> "TextModel":
        """Train on each ``text`` with a ``lang``. Raise if there are more than ``max_languages``."""
        training_df = labelled_df.select(
            F.col("lang").cast("string"), F.col("text").cast("binary")
        )
        counts_df = training_df.where(~F.col("lang").isin("", UNDETERMINED)).mapInArrow(
            _count_trigrams, "lang string, feature long, count long"
        )
        with limit_arrow_batch_bytes(labelled_df.sparkSession):
            totals_df = staged(
                counts_df.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
            )
        if totals_df.select("lang").distinct().count() > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")
        table = totals_df.toArrow()
        languages = [UNDETERMINED, *sorted(table["lang"].unique().to_pylist())]
        counts = np.zeros((len(languages), _FEATURES))
        counts[0] = 1
        counts[pc.index_in(table["lang"], pa.array(languages)), table["feature"]] = (
            table["count"]
        )
        probs = (1 - _NOISE) * counts / counts.sum(
            axis=1, keepdims=True
        ) + _NOISE / _FEATURES
        return cls(languages, np.log(probs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table, with a row per language."""
        rows = (
            {
                "place": index,
                "language": language,
                "log_chances": self.log_chances[index],
            }
            for index, language in enumerate(self.languages)
        )
        schema = "place int, language string, log_chances array<double>"
        create_small_df(spark, rows, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("place")
        log_probs = (
            pc.list_flatten(table["log_chances"]).to_numpy().reshape(-1, _FEATURES)
        )
        return cls(table["language"].to_pylist(), log_probs)


def _log_likelihoods(log_chances: np.ndarray, texts: Texts) -> pa.Array:
    """Return each text's log-likelihoods relative to its best language; null without letters."""
    features, offsets = _hash_trigrams(texts)
    has_letters = np.diff(offsets) > 0
    features = features.astype(np.intp)
    scores = np.zeros((len(texts), len(log_chances)))
    for lang_index, log_probs in enumerate(log_chances):
        scores[has_letters, lang_index] = np.add.reduceat(
            log_probs[features], offsets[:-1][has_letters]
        )
    # Each byte appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
    relative_scores = (scores - scores.max(axis=1, keepdims=True)) / 3
    list_offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(log_chances)
    return pa.ListArray.from_arrays(
        list_offsets, relative_scores.ravel(), mask=pa.array(~has_letters)
    )


def _origin_columns(url: Column, language_tag: Column) -> dict[str, Column]:
    """Return the grouping key for each level and the declared language; empty where unknown."""
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    host = F.rtrim(F.regexp_extract(F.lower(url), host_pattern, 1), F.lit("."))
    keys = {
        "corpus": F.lit("all"),
        "suffix": F.regexp_extract(host, r"\.([^.\d][^.]*)$", 1),
        "domain": F.regexp_extract(host, r"(?:^|\.)([^.]+\.[^.\d][^.]*)$", 1),
        "host": host,
        "declared": F.regexp_extract(
            F.lower(language_tag), r"^\s*([a-z]{2,3})(?![a-z])", 1
        ),
    }
    return {name: F.coalesce(key, F.lit("")) for name, key in keys.items()}


def _shares(weights: Column) -> Column:
    def normalize(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.aggregate(
        weights, F.lit(0.0), lambda total, weight: total + weight, normalize
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _smoothed_language_shares(
    level: str, prior: Column, prior_strength: float
) -> Column:
    """Return the group's leave-one-out language distribution, smoothed towards ``prior``."""
    other_votes = F.zip_with(f"{level}_votes", "votes", lambda total, own: total - own)
    weights = F.zip_with(
        other_votes, prior, lambda votes, prob: votes + prior_strength * prob
    )
    return F.when(F.col(level) == "", prior).otherwise(_shares(weights))


def _with_group_votes(df: DataFrame, languages: int) -> DataFrame:
    """Add the vote totals for each group a row belongs to, joining the input rows only once."""
    keys = [*_LEVELS, "declared"]
    vote_totals = F.array(*(F.sum(F.col("votes")[i]) for i in range(languages))).alias(
        "votes"
    )
    origins_df = staged(df.groupBy(*keys).agg(vote_totals))
    group_ids = {key: F.concat(F.lit(f"{key}:"), key) for key in keys}
    memberships_df = origins_df.select(
        F.explode(F.array(*group_ids.values())).alias("group"), "votes"
    )
    group_lookup = SkewAwareLookup(
        memberships_df.groupBy("group").agg(vote_totals), ["group"]
    )
    origins_df = origins_df.drop("votes")
    for key, group_id in group_ids.items():
        joined_df = group_lookup.join_to(origins_df.withColumn("group", group_id))
        origins_df = joined_df.drop("group").withColumnRenamed("votes", f"{key}_votes")
    return lookup_join(df, origins_df, keys)


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    url: Column | None = None,
    language_tag: Column | None = None,
    keep: list[str] | None = None,
    prior_strength: float = 5.0,
    tag_reliability: float = 0.9,
) -> DataFrame:
    """Add the most probable ``language``, its ``confidence``, and the text-only ``text_language``.

    ``url`` is a URL or a host name, and ``language_tag`` the declared language; either may be
    omitted or null. Each level's distribution is smoothed towards its parent's with a pseudo-count
    of ``prior_strength`` documents. ``tag_reliability`` is the prior probability that a tag can be
    trusted. The result includes the columns in ``keep`` (all by default), with the new columns
    replacing any of the same name.

    A text that is null, has no letters or matches no known language is ``UNDETERMINED``; without
    letters its confidence is 0. Long texts are not truncated. Ties go to the language that the
    model lists first. Duplicate rows each vote and get a result. Empty input gives empty output.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_chances)
    scores = apply_text_kernel(
        F.col("text"),
        lambda: partial(_log_likelihoods, log_probs_bc.value),
        "array<double>",
    )
    origin_cols = _origin_columns(
        *(F.lit("") if col is None else col for col in (url, language_tag))
    )
    votes = _shares(F.transform("votes", lambda log_likelihood: F.exp(log_likelihood)))
    with limit_arrow_batch_bytes(docs.sparkSession):
        votes_df = checkpoint(
            pack_passthrough_columns(
                docs, keep, votes=scores, **origin_cols
            ).withColumn("votes", votes)
        )

    labels = F.lit(model.languages)
    num_languages = len(model.languages)
    df = _with_group_votes(votes_df, num_languages)
    prior = F.array_repeat(F.lit(1 / num_languages), num_languages)
    for level in _LEVELS:
        df = df.withColumn(
            f"{level}_prior", _smoothed_language_shares(level, prior, prior_strength)
        )
        prior = F.col(f"{level}_prior")

    def tag_prior_weight(label: Column, prob: Column) -> Column:
        return (1 - tag_reliability) * prob + F.when(
            label == F.col("declared"), tag_reliability
        ).otherwise(0.0)

    tag_prior = _shares(F.zip_with(labels, "corpus_prior", tag_prior_weight))
    tag_posterior = _smoothed_language_shares("declared", tag_prior, prior_strength)
    tag_likelihood = F.zip_with(
        tag_posterior,
        "corpus_prior",
        lambda conditional, marginal: conditional / marginal,
    )
    weights = _elementwise_product(
        _elementwise_product(prior, tag_likelihood), F.col("votes")
    )
    df = df.withColumn("weights", weights).withColumn(
        "posterior", _shares(F.col("weights"))
    )

    def most_probable_language(probs_col: str) -> Column:
        position = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.element_at(labels, F.coalesce(position, F.lit(1)))

    return unpack_with_results(
        df,
        language=most_probable_language("posterior"),
        confidence=F.zeroifnull(F.array_max("posterior")),
        text_language=most_probable_language("votes"),
    )


def keep_languages(
    docs: DataFrame,
    model: TextModel,
    url: Column | None = None,
    languages: list[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Filter ``docs`` to rows identified as one of ``languages`` with at least ``min_confidence``.

    Rows are returned unchanged. ``languages`` defaults to all trained languages. A model with none
    rejects only texts without letters. Requesting a language the model lacks raises ``ValueError``.
    """
    if unknown := sorted(set(languages or ()) - set(model.languages)):
        raise ValueError(f"The model does not know {', '.join(unknown)}.")
    packed_df = pack_passthrough_columns(
        docs, text=F.col("text"), address=F.lit("") if url is None else url
    )
    predictions_df = identify_languages(
        packed_df, model, F.col("address"), keep=["carried"]
    )
    is_target_language = F.col("language").isin(
        languages or model.languages[1:] or [UNDETERMINED]
    )
    return unpack_with_results(
        predictions_df.where(
            is_target_language & (F.col("confidence") >= min_confidence)
        )
    )
