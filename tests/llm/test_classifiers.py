"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col, concat, lit, when

from tests.comparison import assert_rows, get_executed_plan, rows_of
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df
from watchlake.llm import quality, toxicity
from watchlake.llm.labelled import (
    LabelledSample,
    calibrate,
    collect_labelled_sample,
    sigmoid,
    deduplicate_sample,
)
from watchlake.llm.queries import quality_scores, toxicity_scores

CLASSIFIERS = [
    pytest.param(quality.fit_quality_model, quality.score_quality, id="quality"),
    pytest.param(toxicity.fit_toxicity_model, toxicity.score_toxicity, id="toxicity"),
]
# Synthetic spam and insults.
SPAM_TEXT = " ".join(f"BUY{i}$$$" for i in range(64))
INSULTS = ["numbskull", "blockhead", "nitwit"]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


@pytest.mark.parametrize(
    "query, label, fold, folds, floor",
    [(quality_scores, "quality", 2, 4, 0.97), (toxicity_scores, "toxic", 1, 3, 0.8)],
    ids=["quality", "toxicity"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, label, fold, folds, floor
):
    scores_df = query(spark, data_dir)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = rows_of(scores_df)
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % folds == fold) for row in rows
    )
    assert all(0 <= row[2] <= 1 and row[3] == (row[2] >= 0.7) for row in rows)
    y_pred, y_true = np.array(
        rows_of(
            scores_df.join(labels_df, "doc_id")
            .where("held_out")
            .select("predicted", label)
        )
    ).T
    assert (y_pred[y_true == 1].mean() + 1 - y_pred[y_true == 0].mean()) / 2 >= floor

    flipped_label = when(
        col("doc_id").isin([row[0] for row in rows if row[1]]), 1 - col(label)
    ).otherwise(col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(query(spark, str(tmp_path)), rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = quality.initialize_model(rng)
    model.scorer[:] = rng.normal(size=len(model.scorer))
    features = quality.extract_passage_features(
        pa.array([generate_text(200, 1) + SPAM_TEXT, "", generate_text(90, 2)])
    )
    y_true = np.array([0, 1, 1])

    def compute_loss():
        return -np.log(np.abs(1 - y_true - quality.read(model, features).scores)).mean()

    for params, gradient in zip(
        model, quality.compute_gradients(model, features, y_true)
    ):
        perturbation = 1e-6 * rng.normal(size=params.shape)
        params += perturbation
        loss_plus = compute_loss()
        params -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        params += perturbation


def test_attention_identifies_single_low_quality_passage(spark):
    texts = [
        f"{generate_text(64 * (i % 7), i)} {SPAM_TEXT * (i % 2)} {generate_text(192, -i)}"
        for i in range(200)
    ]
    model = quality.fit_quality_model(
        documents(spark, texts), labels(spark, [(i, 1 - i % 2) for i in range(200)])
    )
    long_text = generate_text(64 * 40, "long")
    scores_df = quality.score_quality(
        documents(spark, [long_text, f"{long_text} {SPAM_TEXT}"]), model
    )
    clean_row, spam_row = sorted(scores_df.collect())
    assert clean_row.score > 0.9 and spam_row.score < 0.5
    assert (spam_row.n_passages, spam_row.top_passage) == (
        41,
        40,
    ) and spam_row.top_weight > 0.5
    assert "Exchange" not in get_executed_plan(scores_df)


@pytest.mark.parametrize(
    "window_words, insults", [(1, INSULTS), (2, ["cedi foguha", "jeki lomuna"])]
)
def test_detects_toxic_passage_at_end_of_long_text(spark, window_words, insults):
    texts = [
        " ".join(
            f"{generate_text(30, (i, insult))} {insult * (i % 4 == 0)}"
            for insult in insults
        )
        for i in range(400)
    ]
    labels_df = labels(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    model = toxicity.fit_toxicity_model(
        documents(spark, texts), labels_df, window_words
    )
    toxic_lengths, non_toxic_lengths = (
        toxicity.compute_compressed_lengths(insults, dictionary)
        for dictionary in (model.toxic, model.ordinary)
    )
    assert (toxic_lengths < non_toxic_lengths).all()
    long_text = generate_text(3000, "long")
    toxic_passage = ", ".join(insults * 3).upper()
    clean_row, toxic_row = sorted(
        toxicity.score_toxicity(
            documents(spark, [long_text, f"{long_text} {toxic_passage}!"]), model
        ).collect()
    )
    assert clean_row.score < 0.3 and toxic_row.score >= 0.7


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark):
    rare_words = " ".join(f"rarity{i}q" for i in range(60))
    texts = [
        f"{generate_text(90, i)} {INSULTS[i % 3] * (i % 4 == 0)}" for i in range(400)
    ]
    texts += [f"{rare_words} {INSULTS[0]} {generate_text(2, i)}" for i in range(100)]
    labels_df = labels(spark, [(i, int(i % 4 == 0 or i >= 400)) for i in range(500)])
    model = toxicity.fit_toxicity_model(documents(spark, texts), labels_df)
    test_df = documents(spark, [rare_words, f"{generate_text(90, 'new')} {INSULTS[1]}"])
    benign_row, toxic_row = sorted(toxicity.score_toxicity(test_df, model).collect())
    assert benign_row.score < 0.3 and toxic_row.score >= 0.7


def test_deduplicate_sample_keeps_first_near_duplicate():
    text = generate_text(100, "text")
    other_text = generate_text(100, "other")
    texts = [
        "",
        "too short",
        text,
        f"edited {text}",
        f"{other_text} {text[:100]}",
        "spam " * 50,
    ]
    assert deduplicate_sample(
        LabelledSample(pa.array(texts), np.arange(6))
    ).labels.tolist() == [0, 1, 2, 4, 5]


@pytest.mark.parametrize(
    "windows",
    [[], [""], ["a"], ["x" * 300_000], INSULTS],
    ids=lambda windows: str(windows)[:9],
)
def test_train_dictionary_handles_edge_case_windows(windows):
    dictionary = toxicity.train_dictionary(
        np.array(windows, object), np.ones(len(windows), int)
    )
    assert zstandard.ZstdCompressionDict(dictionary).dict_id()


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_handles_invalid_utf8_in_labelled_text(spark, fit, score):
    # Deliberately append invalid UTF-8 bytes to each text.
    docs_df = documents(spark, [generate_text(20, seed) for seed in range(9)])
    docs_df = docs_df.withColumn(
        "text", concat("text", lit(b"\xff\xc3").cast("string"))
    )
    model = fit(docs_df, labels(spark, [(i, i % 2) for i in range(9)]))
    assert [0 <= row.score <= 1 for row in score(docs_df, model).collect()] == [
        True
    ] * 9


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_edge_case_rows(spark, fit, score):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels_df = labels(
        spark,
        [(None, 1), (1, 0), (2, None), (3, 7), (4, 1), (4, 1), (4, 0), (7, 0), (99, 1)],
    )
    scores = score(
        docs_df, fit(docs_df, labels_df.withColumn("text", lit("clash")))
    ).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    assert [row.score for row in scores].count(
        next(row.score for row in scores if row.doc_id == 5)
    ) >= 3


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_empty_or_single_class_training_data(spark, fit, score):
    small_df = documents(spark, [generate_text(20, seed) for seed in range(9)])
    empty_df = documents(spark, [])
    untrained_model = fit(empty_df, labels(spark, []))
    assert {row.score for row in score(small_df, untrained_model).collect()} == {0.5}
    assert score(empty_df, untrained_model).collect() == []
    assert (
        min(
            row.score
            for row in score(
                small_df, fit(small_df, labels(spark, [(i, 1) for i in range(9)]))
            ).collect()
        )
        > 0.8
    )


def test_sample_respects_row_and_byte_limits(spark):
    docs_df = documents(spark, [f"{i:010}" for i in range(200)])
    labels_df = labels(spark, [(i, 1) for i in range(200)])
    assert (
        len(
            collect_labelled_sample(
                docs_df, labels_df, max_rows=50, max_bytes=10_000
            ).texts
        )
        == 50
    )
    assert (
        len(
            collect_labelled_sample(
                docs_df, labels_df, max_rows=50, max_bytes=305
            ).texts
        )
        == 30
    )


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(2)
    raw_scores = rng.normal(size=20_000)
    assert calibrate(
        raw_scores, rng.random(20_000) < sigmoid(2 * raw_scores - 1)
    ) == pytest.approx([2, -1], abs=0.1)
