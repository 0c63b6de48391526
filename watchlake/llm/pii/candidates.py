"""High-recall generation of candidate PII spans, and feature extraction for those spans.

Quantifiers are possessive and matches begin only at the start of a character run, so scanning takes
linear time and constant stack space even if the text is one very long word or number.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from watchlake.llm.arrays import bind_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret")
CONTEXT_CHARS = 32

# Context keywords that precede each kind of PII, and keywords that suggest a false positive.
PII_CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "login from"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telephone",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "tax id"),
    "secret": ("token", "secret", "password", "key", "apikey", "bearer", "credential"),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "sku",
        "part",
        "ticket",
        "ref",
        "isbn",
        "ean",
    ),
    *(
        "version",
        "build",
        "commit",
        "sha",
        "checksum",
        "hash",
        "total",
        "price",
        "population",
        "timestamp",
    ),
)

_CHAR_COUNT_PATTERNS = ("[0-9]", r"\p{L}", "[A-Z]", "[G-Zg-z]", r"\.", "-", " ", ":")
_FORMAT_FEATURE_PATTERNS = (
    *(r"^\+", "^0", r"[\[({@]", "::"),
    r"^[0-9]{3}([.-])[0-9]{2,3}\1[0-9]{4}$",
    r"(?i)\W(?:com|org|net|edu|gov|de|fr|es|uk)$",
)


def passes_luhn(value: Column) -> Column:
    """Check whether a value has at most 19 digits and ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), weight_digit)
    return when(
        _has_digit_count_between(value, 2, 19),
        aggregate(terms, lit(0), operator.add) % 10 == 0,
    ).otherwise(False)


def _has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(regexp_replace(value, "[^0-9]+", "")).between(min_digits, max_digits)


def _is_card_number(value: Column) -> Column:
    return _has_digit_count_between(value, 14, 19) & passes_luhn(value)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


class CandidateGenerator(NamedTuple):
    """Generates candidates from matches of `pattern` with at least `min_length` characters.

    `trigger` is a cheaper prefilter regex that occurs in every match. A match accepted by `validator`
    is treated as PII regardless of the model score.
    """

    kind: str
    pattern: str
    trigger: str
    min_length: int
    validator: Callable[[Column], Column] = lambda value: lit(False)


_LOCAL_PART_CHAR_PATTERN = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]{1,63}+"
_AT_PATTERN = r"(?:@| ?[\[({]at[\])}] ?| at (?=[\p{L}\p{N}.-]{1,200}+ dot ))"
_DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9_+/-]"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        5,
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        7,
        _has_valid_octets,
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", "[0-9]", 13, _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        8,
        lambda value: _has_digit_count_between(value, 10, 15),
    ),
    # Non-ASCII or obfuscated ("at", "dot") email addresses, and IPv6 addresses.
    CandidateGenerator(
        "email",
        f"(?i)(?<!{_LOCAL_PART_CHAR_PATTERN}){_LOCAL_PART_CHAR_PATTERN}{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,8}}+",
        r"(?i)[@\[({]| dot ",
        5,
    ),
    CandidateGenerator(
        "ip",
        "(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![0-9A-Za-z])",
        ":",
        7,
    ),
    # Card and phone numbers that the earlier patterns merge with adjacent numbers, plus national formats.
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}+))(?![0-9])",
        "[0-9]",
        13,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?"
        r"(?:(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4}|0?[0-9](?:[ .-][0-9]{2}){4})(?![0-9])",
        "[0-9]",
        9,
    ),
    CandidateGenerator(
        "ssn", r"(?<![0-9A-Za-z])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])", "[0-9]", 9
    ),
    CandidateGenerator(
        "secret",
        f"(?<!{_TOKEN_CHAR_PATTERN})(?=[A-Za-z_+/-]*+[0-9]){_TOKEN_CHAR_PATTERN}{{16,}}+={{0,2}}",
        "[0-9]",
        16,
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return the candidates from all generators for a non-null text. Candidates may overlap.

    Each has `start` and `end` in code points, `kind` as an index into `PII_KINDS`, `validated`, its `value`,
    and the context `before` and `after` it, which stops at adjacent matches from the same generator.
    """
    by_trigger: dict[str, list[Column]] = {}
    for generator in CANDIDATE_GENERATORS:
        by_trigger.setdefault(generator.trigger, []).append(
            _find_matches(text, generator)
        )
    triggered = (
        when(text.rlike(trigger), concat(*matches)).otherwise(array())
        for trigger, matches in by_trigger.items()
    )
    return concat(*triggered)


def describe(candidate: Column) -> Column:
    """Replace a candidate's text fields with an array of format and context `features`."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    cue_flags = (
        when(candidate["kind"] == index, _has_trailing_cue(before, PII_CUES[kind]))
        for index, kind in enumerate(PII_KINDS)
    )
    features = [
        candidate["kind"],
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _FORMAT_FEATURE_PATTERNS),
        passes_luhn(value),
        coalesce(*cue_flags),
        _has_trailing_cue(before, NON_PII_CUES),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:[\p{L}\p{N}$€£#/]|\p{N}[.,-])\z")
        | after.rlike(r"\A(?:[\p{L}\p{N}]|[.,/-]\p{N}| ?[€£])"),
    ]
    feature_array = array(*(feature.cast("int") for feature in features))
    span_fields = (
        candidate[name].alias(name) for name in ("start", "end", "kind", "validated")
    )
    return struct(*span_fields, feature_array.alias("features"))


def _has_trailing_cue(context: Column, cues: tuple[str, ...]) -> Column:
    """Check whether any of `cues` appears in the last three words of `context`."""
    return context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's candidates. Spark does not report match offsets, so sum match and gap lengths instead."""

    def locate_matches(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]

        def build_candidate(end: Column, index: Column) -> Column:
            return struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                lit(PII_KINDS.index(generator.kind)).alias("kind"),
                generator.validator(values[index]).alias("validated"),
                values[index].alias("value"),
                substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        def build_if_long_enough(end: Column, index: Column) -> Column:
            return when(
                length(values[index]) >= generator.min_length,
                build_candidate(end, index),
            )

        offset_deltas = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return F.filter(
            transform(prefix_scan(offset_deltas, operator.add), build_if_long_enough),
            lambda candidate: candidate.isNotNull(),
        )

    values = regexp_extract_all(text, lit(generator.pattern), 0)
    return bind_once(
        struct(values.alias("values"), split(text, generator.pattern).alias("gaps")),
        locate_matches,
    )
