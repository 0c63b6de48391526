"""Tests for PII detection and redaction. All addresses, numbers and tokens are synthetic."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql.functions import col, exists, size

from tests.comparison import assert_rows, get_executed_plan, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import make_df
from watchlake.llm.pii.boosting import fit_trees, predict, to_sql
from watchlake.llm.pii.examples import generate_synthetic_examples
from watchlake.llm.pii.model import fit_span_model
from watchlake.llm.pii.redaction import find_personal_data, redact_personal_data
from watchlake.llm.queries import personal_data


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTION_CASES = {
    "😀 Mail jo@mail.example.com, from 192.0.2.7.": "😀 Mail [EMAIL], from [IP].",
    "Write to anna [at] example [dot] org today": "Write to [EMAIL] today",
    "Ask josé.ruiz@example.es first": "Ask [EMAIL] first",
    "Reach us on (415) 555-0132 or 415-555-0199.": "Reach us on [PHONE] or [PHONE].",
    "My phone is 4155550132 now": "My phone is [PHONE] now",
    "seen at 2001:db8:85a3::8a2e:370:7334 twice": "seen at [IP] twice",
    "paid 4111111111111111 4012888888881881 both": "paid [CARD] [CARD] both",
    "mistyped card number 4111 1111 1111 1112": "mistyped card number [CARD]",
    "SSN: 078-05-1120": "SSN: [SSN]",
    'api_key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'api_key = "[SECRET]"',
    "\N{ZERO WIDTH NO-BREAK SPACE}+1 192.0.2.100 55 overlap": "\N{ZERO WIDTH NO-BREAK SPACE}[PHONE] overlap",
}
NON_PII_TEXTS = [
    "Your order 4155550132 has shipped",
    "a plain number 4111111111111112 here",
    "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c fixed it",
    "at 12:30:45 on 2024-01-05, as in 1990-2005, for $1,299.50",
    "not an address 999.812.3.4 at all",
    "Licensed under CC BY-NC 4.0. Look at example.com.",
]


def test_validated_spans_match_reference_rules(spark, tmp_path):
    parts = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "0256",
        "1.2.3.4",
        "4111111111111111",
        "😀",
    ]
    rng = random.Random(6)
    texts = [
        "".join(rng.choices([*parts, "+1 (555) 555-0100", "\n", "_"], k=i % 25))
        for i in range(600)
    ]
    documents(spark, [*texts, None]).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in enumerate([*texts, ""]):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(4)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(
                    ",".join(span[2] for span in spans).encode()
                ).hexdigest(),
            )
        )
    assert min(np.sum([row[1:5] for row in expected], axis=0)) > 30
    assert_rows(personal_data(spark, str(tmp_path)).drop("spans"), expected)


def test_redacts_by_format_and_context_without_python_udf_or_shuffle(spark):
    redacted_df = redact_personal_data(
        documents(spark, [*REDACTION_CASES, *NON_PII_TEXTS])
    )
    assert [text for _, text in sorted(rows_of(redacted_df))] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(redacted_df))


def test_precision_and_recall_on_holdout_examples(spark):
    holdout_df = generate_synthetic_examples(spark, 10_000).join(
        generate_synthetic_examples(spark), "text", "anti"
    )
    scored_df = find_personal_data(holdout_df, output="found").where(
        ~exists("found", lambda span: span["validated"])
    )
    y_pred, y_true = np.array(
        rows_of(scored_df.select(size("found") > 0, col("spans").isNotNull()))
    ).T
    assert (
        len(y_pred) > 1000
        and y_true[y_pred].mean() > 0.93
        and y_pred[y_true].mean() > 0.93
    )


def test_generated_sql_matches_tree_predictions(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 3))
    labels = ((features[:, 0] > 4) & (features[:, 1] < 6)).astype(int)
    trees = fit_trees(features, labels, count=8, depth=3)
    margins = sum(predict(tree, features) for tree in trees)
    assert ((margins > 0) == labels).all()
    features_df = make_df(
        spark, "id int, features array<int>", list(enumerate(features.tolist()))
    )
    assert_rows(
        features_df.selectExpr(
            "id", " + ".join(to_sql(tree, "features") for tree in trees)
        ),
        list(enumerate(margins)),
    )


def test_model_without_training_data_falls_back_to_validators(spark):
    model = fit_span_model(generate_synthetic_examples(spark, 0))
    assert_rows(
        redact_personal_data(documents(spark, ["a@b.c (415) 555-0132"]), model),
        [(0, "[EMAIL] (415) 555-0132")],
    )


def test_handles_edge_case_rows(spark):
    long_rows = [
        (9, "7" * 200_000),
        (10, "1 " * 100_000),
        (11, "w" * 200_000 + " @"),
        (12, "+1" + "(" * 100_000),
    ]
    many_emails_row = (13, "é a@b.example " * 20_000)
    edge_case_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *long_rows, many_emails_row])
    )
    expected = [*make_edge_case_rows(), *long_rows, (13, "é [EMAIL] " * 20_000)]
    assert_rows(
        redact_personal_data(edge_case_df),
        [row + CONFLICTING_COLUMN_NAMES for row in expected],
    )
    assert find_personal_data(edge_case_df.where("doc_id = 1")).first().spans == []
    assert redact_personal_data(documents(spark, [])).collect() == []
