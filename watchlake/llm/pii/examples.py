"""Synthetic labelled sentences used to train the default model when no annotated data is available.

All values are randomly generated from the masks below and are not real PII. In a mask, `#` is a digit,
`?` a lowercase letter, `~` a hexadecimal digit, `*` a letter or digit, and `!` a Luhn check digit.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from watchlake.llm.pii.candidates import PII_CUES, NON_PII_CUES, passes_luhn
from watchlake.operators.frames import with_column_no_pushdown

# PII unless the context indicates otherwise.
UNAMBIGUOUS_MASKS = {
    "email": (
        "?????é@??????.de",
        "????.??? [at] ????? [dot] org",
        "??????(at)????.??",
        "???? at ??????? dot com",
    ),
    "ip": (
        "2~~~:~~~:~~~~:~:~~~~:~~:~~~~:~~~~",
        "2~~~:~~~~::~~~:~~~~",
        "fe80::~~~~",
        "2~~~:~~~:~~::~",
    ),
    "card": (
        "###############!",
        "3#############!",
        "#### #### #### ###!",
        "####.####.####.###!",
        "3### ###### ####!",
    ),
    "phone": (
        "(###) ###-####",
        "+1 (###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "+## ### #######",
    ),
    "ssn": ("###-##-####",),
}
# PII only when preceded by a cue.
AMBIGUOUS_MASKS = {
    "email": ("?????? at ??? dot ??????",),
    "card": (
        "################",
        "####-####-####-####",
        "#### #### #### ####",
        "4###########!",
    ),
    "phone": (
        "##########",
        "###########",
        "### ### ###",
        "### ### ####",
        "0###/######",
        "0## #### ####",
        "+## ######",
    ),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        "~" * 39 + "#",
        "~" * 31 + "#",
        "~" * 63 + "#",
        "*" * 19 + "#",
        "??_" + "*" * 30 + "#",
    ),
}
# Hard negatives: never PII, but matched by a candidate generator of that kind.
NON_PII_MASKS = {
    "ip": ("1#:##:##", "0#:##:##:##", "#.#.9###.###", "7##.8##.###.###"),
    "card": (
        "## ## ## ## ### ##",
        "1### 2### 1###",
        "#" * 24,
        "20##-0#-1# 1# ##",
        "# # # # # # # # #",
    ),
    "phone": ("19##-20##", "###.######", "+#.#####", "##.###.###"),
    "secret": ("?????-????-??-20##-?????", "???/??????/????#/?????"),
}

_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "~": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
_MASK_SPEC_TYPE = "struct<kind: string, mask: string, evident: boolean, harmless: boolean, cues: array<string>>"
_CUE_SEPARATORS = (" ", ": ", " is ", " number ", " no. ", ' = "', " me at ")
_FILLER_WORDS = (
    "",
    "and",
    "see",
    "as noted",
    "Thanks,",
    "und dann",
    "avec le",
    "para el",
    "It was",
    "value",
    "from",
)
_SUFFIXES = (
    "",
    ".",
    ", and so on",
    " for now",
    '"',
    "\nNext",
    "!",
    ")",
    " 1 2 3 4 5 6 7 8",
)


def generate_synthetic_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Deterministically generate `count` short texts with one value each, labelled in `spans` if it is PII."""
    mask_specs = [
        {
            "kind": kind,
            "mask": mask,
            "evident": masks is UNAMBIGUOUS_MASKS,
            "harmless": masks is NON_PII_MASKS,
            "cues": PII_CUES[kind],
        }
        for masks in (UNAMBIGUOUS_MASKS, AMBIGUOUS_MASKS, NON_PII_MASKS)
        for kind in masks
        for mask in masks[kind]
    ]
    mask_spec = _pseudo_random_choice(mask_specs, "shape", _MASK_SPEC_TYPE)
    context_type = _pseudo_random_choice(
        ("cued", "cued", "plain", "plain", "plain", "explained", "embedded"), "setting"
    )
    df = spark.range(count, numPartitions=2).select(
        "id", context_type.alias("setting"), inline(array(mask_spec))
    )
    df = with_column_no_pushdown(df, "value", _fill_mask(col("mask")))
    df = with_column_no_pushdown(df, "value", _with_check_digit(col("value")))

    context_type = col("setting")
    value = col("value")
    leading_phrase = (
        when(
            context_type == "cued", col("cues")[_pseudo_random_int(size("cues"), "cue")]
        )
        .when(context_type == "explained", _pseudo_random_choice(NON_PII_CUES, "cue"))
        .otherwise(_pseudo_random_choice(_FILLER_WORDS, "cue"))
    )
    prefix = when(context_type == "embedded", "item 7-").otherwise(
        concat(leading_phrase, _pseudo_random_choice(_CUE_SEPARATORS, "link"))
    )
    is_unambiguous_address = col("evident") & col("kind").isin("email", "ip")
    is_pii = (
        is_unambiguous_address
        | col("evident") & (context_type == "plain")
        | ~col("harmless") & (context_type == "cued")
    )
    span = struct(
        "kind",
        length(prefix).alias("start"),
        (length(prefix) + length(value)).alias("end"),
    )
    text = concat(prefix, value, _pseudo_random_choice(_SUFFIXES, "ending"))
    uppercase_text = translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return df.select(
        when(_pseudo_random_int(lit(8), "case") == 0, uppercase_text)
        .otherwise(text)
        .alias("text"),
        when(is_pii, array(span)).alias("spans"),
    )


def _pseudo_random_int(bound: Column, salt: str | Column) -> Column:
    return pmod(xxhash64("id", lit(salt)), bound).cast("int")


def _pseudo_random_choice(
    options: Sequence, salt: str, option_type: str = "string"
) -> Column:
    return from_json(lit(json.dumps(options)), f"array<{option_type}>")[
        _pseudo_random_int(lit(len(options)), salt)
    ]


def _fill_mask(mask: Column) -> Column:
    def fill_char(char: Column, index: Column) -> Column:
        replacements = (
            when(
                char == symbol,
                substring(
                    lit(alphabet), _pseudo_random_int(lit(len(alphabet)), index) + 1, 1
                ),
            )
            for symbol, alphabet in _ALPHABETS.items()
        )
        return coalesce(*replacements, char)

    return array_join(transform(split(mask, ""), fill_char), "")


def _with_check_digit(value: Column) -> Column:
    candidates = transform(
        split(lit(string.digits), ""), lambda digit: replace(value, lit("!"), digit)
    )
    return when(value.endswith("!"), F.filter(candidates, passes_luhn)[0]).otherwise(
        value
    )
