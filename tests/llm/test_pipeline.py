"""Test each stage of the corpus pipeline. All documents and credentials are synthetic."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from formguide.llm.inputs import default_tokenizer
from formguide.llm.language import TextModel
from formguide.runtime import run_concurrently, new_scratch_path, staged
from tests.llm.support import to_sorted_tuples, make_random_text, table

BENCHMARK_ITEM = make_random_text(1, 30)
CLEAN_DOCS = [
    (1, make_random_text(2, 80)),
    (None, make_random_text(3, 40)),
    (2, make_random_text(4, 20_000)),
    (3, make_random_text(5, 40)),
]
UNKNOWN_LANGUAGE_DOCS = [
    (10, None),
    (11, ""),
    (12, "404 -- 503"),
    (13, "ξένο κείμενο " * 9),
]
DUPLICATE_DOCS = [
    (20, make_random_text(2, 80) + " ba"),
    (3, make_random_text(5, 40)),
    (None, make_random_text(2, 80)),
]
CONTAMINATED_DOCS = [(30, f"{make_random_text(6, 60)} {BENCHMARK_ITEM}")]
DOC_WITH_SECRET = (40, f"{make_random_text(7, 50)} password=made-up-1")
REDACTED_DOC = (40, f"{make_random_text(7, 50)} password=<redacted>")


def create_documents_df(spark, rows):
    columns = {
        "lang": F.expr("if(doc_id IN (3, 13), NULL, 'zz')"),
        "source": F.expr("if(doc_id % 2 = 0, 'crawl', NULL)"),
        "n_chars": F.length("text").cast("long"),
    }
    return table(spark, rows).withColumns(columns)


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, data_dir):
    docs_df = create_documents_df(
        spark,
        [
            *CLEAN_DOCS,
            *UNKNOWN_LANGUAGE_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            DOC_WITH_SECRET,
        ],
    )
    remaining_by_stage = [
        [*DUPLICATE_DOCS, *CONTAMINATED_DOCS, DOC_WITH_SECRET],
        [*CONTAMINATED_DOCS, DOC_WITH_SECRET],
        [DOC_WITH_SECRET],
        [REDACTED_DOC],
    ]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), remaining_docs in zip(
        cleaning_stages, remaining_by_stage, strict=True
    ):
        docs_df = staged(stage(spark, docs_df, data_dir))
        expected_df = create_documents_df(spark, CLEAN_DOCS + remaining_docs)
        assert docs_df.dtypes == expected_df.dtypes, name
        assert to_sorted_tuples(docs_df.collect()) == to_sorted_tuples(
            expected_df.collect()
        ), name

    pieces = sorted(pack(spark, docs_df, data_dir).collect(), key=lambda row: row.piece)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in [*CLEAN_DOCS, REDACTED_DOC]:
        token_ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert (tokenizer.decode(token_ids[:-1].tolist()), token_ids[-1]) == (text, 2)


def test_uses_saved_model_for_unlabelled_documents_and_cleans_up_intermediate_files(
    spark, data_dir
):
    greek_doc = UNKNOWN_LANGUAGE_DOCS[-1]
    labelled_df = spark.createDataFrame(
        [("zz", CLEAN_DOCS[2][1]), ("el", greek_doc[1])], ["lang", "text"]
    )
    TextModel.fit(labelled_df).save(spark, f"{data_dir}/language_model.parquet")
    conflicting_columns = (
        "key",
        "language",
        "confidence",
        "address",
        "steps",
        "length",
        "ids",
        "offset",
    )
    docs_df = table(spark, [CLEAN_DOCS[0], CLEAN_DOCS[0], greek_doc]).withColumns(
        dict.fromkeys(conflicting_columns, F.lit(0))
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    scratch_root = Path(urlparse(new_scratch_path(spark)).path).parent
    files_before = set(scratch_root.rglob("part-*"))
    packed_df = corpus_pipeline.run(spark, data_dir, languages=["zz"])
    assert [row.doc_id for row in packed_df.where("piece = 0").collect()] == [1]
    output_files = {Path(urlparse(path).path) for path in packed_df.inputFiles()}
    assert set(scratch_root.rglob("part-*")) - files_before == output_files


def test_concurrent_stages_leave_session_config_unchanged(spark, data_dir):
    docs_df = create_documents_df(spark, CLEAN_DOCS[:2])
    conf_before = spark.conf.getAll
    stage_calls = [
        partial(stage, spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in run_concurrently(spark, stage_calls)] == [2] * len(
        stage_calls
    )
    assert spark.conf.getAll == conf_before


def test_empty_input_produces_no_sequences(spark, data_dir):
    create_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
