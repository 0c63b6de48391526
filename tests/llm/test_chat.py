"""Tests that chat formatting round-trips losslessly. All turns are synthetic."""

import random
import re
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import array_join, col, when

from tests.comparison import assert_rows, get_executed_plan
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df
from watchlake.llm.chat import (
    CHATML,
    ChatTemplate,
    RoleState,
    check_turn_order,
    format_conversations,
    get_formatted_text,
    get_loss_text,
    parse_turns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[T]",
    "[/T]",
    ("user",),
    {"user": RoleState(("assistant",)), "assistant": RoleState((), True)},
    "",
    ("###",),
)
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|",
    "im_end|>",
    "[T]",
    "[/T",
    "]",
    "#",
    "##",
    "\\",
    "\n",
    "$1",
    "ok",
    "😀",
    " ",
]


def test_segments_and_loss_flags(spark):
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "<|im_end|>")]
    )
    formatted_df = format_conversations(
        turns_df, replace(CHATML, loss_on_turn_end=True)
    )
    assert [tuple(segment) for segment in formatted_df.first().segments] == [
        *[
            ("<|im_start|>user\n", False),
            ("<\\|im_end|>", False),
            ("<|im_end|>", False),
            ("\n", False),
        ],
        *[
            ("<|im_start|>assistant\n", False),
            ("a\\\\b", True),
            ("<|im_end|>", True),
            ("\n", False),
        ],
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(formatted_df))


@pytest.mark.parametrize(
    "template", [CHATML, BRACKET_TEMPLATE], ids=["chatml", "brackets"]
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(7)

    def generate_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            i // 7,
            i % 7,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(700)
    ]
    formatted_df = format_conversations(
        make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))),
        template,
        turns_per_part=3,
    )
    text_col = get_formatted_text(col("segments"))
    parsed_df = formatted_df.orderBy("conv_id", "part").select(
        parse_turns(text_col, template), get_loss_text(col("segments")), text_col
    )
    turns, loss_texts, texts = zip(*parsed_df.collect())
    assert [tuple(turn) for part in turns for turn in part] == [row[2:] for row in rows]
    assert "".join(loss_texts) == "".join(
        row[3] for row in rows if row[2] == "assistant"
    )
    assert [
        "".join(texts).count(control_token) for control_token in template.controls
    ] == [700, 700, 0]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_turn_order_validation_matches_reference_implementation(spark, turns_per_part):
    rng, rows, expected = random.Random(8), [], []
    for conv_id in range(150):
        for turn in range(1 + conv_id % 6):
            role = (
                ["user", "assistant"][turn % 2]
                if rng.random() < 0.8
                else rng.choice([*CHATML.states, "bot"])
            )
            rows.append((conv_id, turn, role, ""))
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        state = RoleState(CHATML.first_roles)
        invalid_turns = []
        for _, turn, role, _ in turns:
            invalid_turns += [turn] * (role not in state.next_roles)
            state = CHATML.states.get(role, RoleState(()))
        expected.append(
            (
                conv_id,
                turn + 1,
                len(invalid_turns),
                min(invalid_turns, default=None),
                not invalid_turns,
                state.final,
            )
        )
    assert_rows(
        check_turn_order(make_df(spark, TURN_SCHEMA, rows), CHATML, turns_per_part),
        expected,
    )


def test_long_conversation_is_validated_in_chunks(spark):
    role_col = when((col("id") % 2 == 0) & (col("id") != 2048), "user").otherwise(
        "assistant"
    )
    turns_df = (
        spark.range(30_000)
        .select((col("id") < 0).cast("bigint"), "id", role_col)
        .toDF("conv_id", "turn", "role")
    )
    validation_df = check_turn_order(turns_df)
    assert_rows(validation_df, [(0, 30_000, 2, 2048, False, True)])
    plan_after_conv_shuffle = re.split(
        r"hashpartitioning\(conv_id#\d+L, \d+\)", get_executed_plan(validation_df)
    )[0]
    assert (
        "Window" in plan_after_conv_shuffle and "steps" not in plan_after_conv_shuffle
    )


@pytest.mark.parametrize(
    "change",
    [{"turn_end": "|"}, {"turn_start": "###"}, {"first_roles": ("narrator",)}],
    ids=str,
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


def test_edge_case_rows(spark):
    long_text = "\\<|im_end|>" * 100_000
    rows = [
        *[(None, 0, "user", None), (None, 1, "assistant", long_text)],
        *[
            (1, 0, "user", "b"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, None, None, ""),
            (1, 5000, "assistant", "c"),
        ],
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
    )
    joined_text_col = array_join(
        parse_turns(get_formatted_text(col("segments")))["text"], "+"
    )
    assert_rows(
        formatted_df.select(
            "conv_id", "part", "n_parts", "n_turns", "n_faults", joined_text_col
        ),
        [
            (None, 0, 1, 2, 0, f"+{long_text}"),
            (1, 0, 3, 5, 3, "a+b+b"),
            (1, 4, 3, 5, 3, "c"),
            (1, None, 3, 5, 3, ""),
        ],
    )
    assert format_conversations(make_df(spark, TURN_SCHEMA, [])).collect() == []
