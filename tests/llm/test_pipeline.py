"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import concat, length, lit, xxhash64
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df
from watchlake.llm.tokenizing import TOKEN_DTYPE, read_tokenizer

BENCHMARK_ITEM = generate_text(30, "item")


def dataset(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return spark.read.parquet(f"{tmp_path}/documents.parquet")


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text(3000, "original")
    pii_prefix = generate_text(60, "private")
    texts = [
        original,
        original,
        f"{original} more",
        "spam " * 100,
        f"{generate_text(60, 4)} {BENCHMARK_ITEM}",
        f"{pii_prefix} jo@mail.example",
    ]
    dataset(spark, tmp_path, texts)
    ids = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
        )
    decode = Tokenizer.from_str(read_tokenizer()).decode
    assert {doc_id: decode(tokens[:-1]) for doc_id, tokens in ids.items()} == {
        0: original,
        5: f"{pii_prefix} [EMAIL]",
    }


@pytest.mark.parametrize(
    "name, rows",
    [
        ("quality_rules", 6),
        ("near_duplicates", 7),
        ("decontamination", 12),
        ("personal_data", 12),
    ],
)
def test_stage_preserves_schema_for_edge_case_rows(spark, tmp_path, name, rows):
    docs_df = dataset(spark, tmp_path, make_edge_case_rows())
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert result_df.dtypes == docs_df.dtypes and len(result_df.collect()) == rows


def test_redaction_updates_character_count(spark, tmp_path):
    redacted_df = corpus_pipeline.redact(
        spark, dataset(spark, tmp_path, ["to jo@mail.example", None]), str(tmp_path)
    )
    assert_rows(
        redacted_df.select("text", "n_chars"), [("to [EMAIL]", 10), (None, None)]
    )


def test_empty_input_produces_no_pieces(spark, tmp_path):
    dataset(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_tolerate_invalid_utf8(spark, tmp_path):
    # The text is corrupted on purpose.
    docs_df = dataset(spark, tmp_path, [f"{generate_text(60, 1)} jo@mail.example "])
    docs_df = docs_df.withColumn(
        "text", concat("text", lit(b"\xff\xc3").cast("string"))
    )
    for _, stage in corpus_pipeline.STAGES:
        assert (
            len(stage(spark, docs_df, str(tmp_path)).select(xxhash64("*")).collect())
            == 1
        )
