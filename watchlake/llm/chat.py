"""Formatting conversations for training by a state machine over roles, with built-in functions only.

A table of turns has `conv_id`, `turn`, `role` and `text`; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lag,
    last,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from watchlake.llm.arrays import bind_once

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class RoleState:
    """The state in a turn of one role: who may speak next, whether the text is learnt, and if it may be the last."""

    next_roles: tuple[str, ...]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_start`, role, a line break, text, `turn_end`, `separator`.

    In roles and texts a backslash is doubled, and one is put after the first character of either marker
    and of each `reserved` string. `loss_on_turn_end` also teaches the model to end its turn.
    """

    turn_start: str
    turn_end: str
    first_roles: tuple[str, ...]
    states: Mapping[str, RoleState]
    separator: str = "\n"
    reserved: tuple[str, ...] = ()
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control or "\n" in control
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash or line break"
            )
        markers = (self.turn_start, self.turn_end)
        tails = [
            control[cut:] for control in self.controls for cut in range(1, len(control))
        ]
        if any(
            marker.startswith(tail) or tail.startswith(marker)
            for marker in markers
            for tail in tails
        ):
            raise ValueError(
                "a marker could complete a control string that a text leaves unfinished"
            )
        reachable = set(self.first_roles).union(
            *(state.next_roles for state in self.states.values())
        )
        if unknown := reachable - self.states.keys():
            raise ValueError(f"roles without a state: {sorted(unknown)}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    reserved=("<|endoftext|>",),
    first_roles=("system", "user"),
    states={
        "system": RoleState(next_roles=("user",)),
        "user": RoleState(next_roles=("assistant",)),
        "assistant": RoleState(next_roles=("user", "tool"), loss=True, final=True),
        "tool": RoleState(next_roles=("assistant", "tool")),
    },
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """The `segments` (`text`, `loss`) of each conversation, with the verdict of `check_turn_order`.

    A row holds one `part` of a conversation: `turns_per_part` successive turn numbers. An ordinary
    conversation is thus one row, an endless one is spread over tasks, and texts are shuffled once.
    `n_parts` tells how many there are, and their texts joined in order of `part` are the whole.

    Every turn is formatted whole, even in an invalid conversation. A null text or role is written as an
    empty one. Turns with one number, repeated rows too, all stay, ordered by role and text; those
    without a number come last, in a null part. A null id is an id, and no rows give no rows.
    """
    turn = struct(
        "turn", _role_or_empty().alias("role"), coalesce("text", lit("")).alias("text")
    )
    key = struct("conv_id", _get_part_index(turns_per_part).alias("part")).alias("key")
    parts = turns.groupBy(key).agg(sort_array(collect_list(turn)).alias("turns"))
    verdicts = _validate_conversations(turns, template, turns_per_part).withColumn(
        "key", struct("conv_id", "part")
    )
    segments = flatten(
        transform(
            "turns", lambda each: _render_turn(each["role"], each["text"], template)
        )
    )
    return (
        verdicts.join(parts, "key")
        .withColumn("segments", segments)
        .drop("key", "turns")
    )


def check_turn_order(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Per conversation: `n_turns`, `n_faults`, `first_fault_turn`, `valid` (no fault) and `complete` (a final state).

    A turn is a fault if its role may not follow the one before, or its number is null or already taken.
    After a fault the machine goes on in the state of that turn's role; an unknown role allows no next one.
    """
    return (
        _validate_conversations(turns, template, turns_per_part)
        .drop("part", "n_parts")
        .distinct()
    )


def get_formatted_text(segments: Column) -> Column:
    """The text that a model is given."""
    return array_join(segments["text"], "")


def get_loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return unescape(
        get_formatted_text(F.filter(segments, lambda segment: segment["loss"]))
    )


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The (`role`, `text`) of each turn, read back from formatted text alone."""
    closing = len(template.turn_end + template.separator)

    def parse(turn: Column) -> Column:
        def with_role(role: Column) -> Column:
            text = substring(
                turn, length(role) + 2, length(turn) - length(role) - 1 - closing
            )
            return struct(unescape(role).alias("role"), unescape(text).alias("text"))

        return bind_once(regexp_extract(turn, r"(?s)\A(?:[^\\\n]|\\.)*+", 0), with_role)

    after_markers = F.filter(
        split(formatted, re.escape(template.turn_start)), lambda piece, place: place > 0
    )
    return transform(after_markers, parse)


def escape(text: Column, template: ChatTemplate = CHATML) -> Column:
    """`text` without any control string of the template, such that `unescape` restores it."""
    before_rest = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in template.controls
    )
    return regexp_replace(text, rf"\\|{before_rest}", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _role_or_empty() -> Column:
    return coalesce("role", lit(""))


def _get_part_index(turns_per_part: int) -> Column:
    return expr(f"turn div {turns_per_part:d}")


def _render_turn(role: Column, text: Column, template: ChatTemplate) -> Column:
    """The machine's output in the state of `role`."""
    learnt = role.isin([name for name, state in template.states.items() if state.loss])
    one_line_role = replace(escape(role, template), lit("\n"), lit("\\\n"))
    header = concat(lit(template.turn_start), one_line_role, lit("\n"))
    segments = (
        (header, False),
        (escape(text, template), learnt),
        (template.turn_end, learnt & lit(template.loss_on_turn_end)),
        (template.separator, False),
    )
    return array(
        *(
            struct(lit(part).alias("text"), lit(loss).alias("loss"))
            for part, loss in segments
        )
    )


def _is_valid_transition(state: Column, role: Column, template: ChatTemplate) -> Column:
    """The transition table. The start state is null."""
    allowed = when(state.isNull(), role.isin(*template.first_roles))
    for name, each in template.states.items():
        allowed = allowed.when(state == name, role.isin(*each.next_roles))
    return allowed.otherwise(False)


def _validate_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Join the runs over a conversation's parts, by judging the step into each from the state before it."""
    in_order = Window.partitionBy("conv_id").orderBy(asc_nulls_last("part"))
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = _validate_parts(turns, template, turns_per_part).withColumn(
        "entry", lag("run.state").over(in_order)
    )
    refused = col("first_turn").isNotNull() & ~_is_valid_transition(
        col("entry"), col("first_role"), template
    )
    n_faults = F.sum(col("run.faults") + refused.cast("int")).over(whole)
    first_fault = when(refused, col("first_turn")).otherwise(col("run.first_fault"))
    final_states = [name for name, state in template.states.items() if state.final]
    return runs.select(
        "conv_id",
        "part",
        count("*").over(whole).alias("n_parts"),
        F.sum("n_turns").over(whole).alias("n_turns"),
        n_faults.alias("n_faults"),
        F.min(first_fault).over(whole).alias("first_fault_turn"),
        (n_faults == 0).alias("valid"),
        last("run.state").over(whole).isin(final_states).alias("complete"),
    )


def _validate_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """The machine's `run` over each part, taking its `first_role` as allowed.

    A state depends only on the last role, so parts run side by side and each leaves one narrow row.
    """
    counted = turns.groupBy("conv_id", "turn", _role_or_empty().alias("role")).count()
    steps = sort_array(collect_list(struct("turn", "role", "count"))).alias("steps")
    parts = counted.groupBy(
        "conv_id", _get_part_index(turns_per_part).alias("part")
    ).agg(steps, F.sum("count").alias("n_turns"))

    def machine(
        state: Column, turn: Column, faults: Column, first_fault: Column
    ) -> Column:
        numbers = {"turn": turn, "faults": faults, "first_fault": first_fault}
        return struct(
            state.alias("state"),
            *(value.cast("bigint").alias(name) for name, value in numbers.items()),
        )

    def advance(run: Column, step: Column) -> Column:
        new_number = step["turn"].isNotNull() & ~step["turn"].eqNullSafe(run["turn"])
        allowed = run["state"].isNull() | _is_valid_transition(
            run["state"], step["role"], template
        )
        faults = step["count"] - (new_number & allowed).cast("int")
        first_fault = coalesce(run["first_fault"], when(faults > 0, step["turn"]))
        return machine(step["role"], step["turn"], run["faults"] + faults, first_fault)

    start = machine(
        lit(None).cast("string"), turn=lit(None), faults=lit(0), first_fault=lit(None)
    )
    first = (col("steps")[0][name].alias(f"first_{name}") for name in ("turn", "role"))
    return parts.select(
        "conv_id",
        "part",
        "n_turns",
        *first,
        aggregate("steps", start, advance).alias("run"),
    )
