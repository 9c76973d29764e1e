"""Input tables and the default language model and tokenizer for corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from formguide.llm.language import TextModel
from formguide.sources import files


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table such as ``pages``, ``benchmark``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_language_model(
    spark: SparkSession, data_dir: str, docs_df: DataFrame
) -> TextModel:
    """The saved ``language_model.parquet`` among the tables, or else one fitted on the spot.

    It then learns from ``docs`` if they have a ``lang``, and from the table ``documents`` if not.
    """
    model_path = f"{data_dir}/language_model.parquet"
    if files.exists(spark, model_path):
        return TextModel.load(spark, model_path)
    training_df = (
        docs_df if "lang" in docs_df.columns else read_corpus_table(spark, data_dir)
    )
    if "lang" not in training_df.columns:
        raise ValueError(
            f"The documents have no lang to learn from. Save a TextModel as {model_path}."
        )
    return TextModel.fit(training_df)


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
