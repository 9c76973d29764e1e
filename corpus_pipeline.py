"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, regardless of their names. No stage truncates
long texts, and empty input produces empty output.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.llm.credentials import redact_credentials
from formguide.llm.decontamination import drop_contaminated
from formguide.llm.inputs import (
    default_language_model,
    default_tokenizer,
    read_corpus_table,
)
from formguide.llm.language import TextModel, keep_languages
from formguide.llm.near_duplicates import drop_near_duplicates
from formguide.llm.packing import pack_pieces
from formguide.llm.tokens import tokenize_into_pieces
from formguide.runtime import make_durable_materialiser, sweeping, temporary_tables


def keep_wanted_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: TextModel | None = None,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep documents confidently classified as one of ``languages``.

    ``languages`` defaults to all that the model supports, and ``model`` defaults to
    ``default_language_model``. No ``lang`` column is required. Null or empty texts and ties between
    languages are dropped. A null or missing ``source`` is simply not used as a signal. Duplicate
    rows each count as a vote and are kept or dropped together. Long texts are not truncated, and
    extra columns of any name are preserved.
    """
    source_col = F.col("source") if "source" in docs.columns else None
    model = model or default_language_model(spark, sf_dir, docs)
    return keep_languages(docs, model, source_col, languages)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Null ids sort last, ties are broken by a hash of the text, and identical rows collapse to one.
    Null and empty texts never match anything and are always kept. Long texts are compared in full,
    and extra columns of any name are preserved.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    The filter depends only on the text, so there are no ties and duplicate rows are kept or dropped
    together. Null and empty texts are kept. Long texts are searched in full, and extra columns of
    any name are preserved.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for modified texts.

    All rows are kept, including duplicates, and null texts stay null. Overlapping matches share one
    placeholder. Long texts are scanned in full, and extra columns of any name are preserved.
    """
    return redact_credentials(docs, length_column="n_chars")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, their CRC and its packed position.

    All rows are packed, including those with duplicate or null ids. A null or empty text yields
    only the end token. Long texts are split into pieces without truncation. Pieces of equal length
    keep their input order, and extra columns are ignored.
    """
    pieces = tokenize_into_pieces(docs, default_tokenizer())
    columns = ["doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")]
    return pack_pieces(pieces).select(*columns, "sequence_id", "offset", "ids")


STAGES = [
    ("language_id", keep_wanted_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_for_training),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    language_model: TextModel | None = None,
    languages: list[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet.

    A stage's input and temporary tables are deleted once its output is written, so only the final
    result remains in the shared directory.
    """
    language_stage = partial(
        keep_wanted_languages, model=language_model, languages=languages
    )
    stages = [
        language_stage if stage is keep_wanted_languages else stage
        for _, stage in STAGES
    ]
    docs = read_corpus_table(spark, sf_dir)
    with ExitStack() as input_cleanup:
        for stage_number, stage in enumerate(stages, 1):
            with ExitStack() as output_cleanup:
                materialise = make_durable_materialiser(spark)
                if stage_number < len(stages):
                    materialise = output_cleanup.enter_context(temporary_tables(spark))
                with sweeping(spark, checkpoints=True):
                    docs = materialise(stage(spark, docs, sf_dir))
                input_cleanup.close()
                input_cleanup.push(output_cleanup.pop_all())
    return docs
