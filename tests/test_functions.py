"""Tests for the scalar column functions."""

import hashlib
import json
from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, lit

from tests.comparison import rows_of
from tests.samples import make_df
from watchlake.functions import json_text, times, values


def apply_column_function(spark, function, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(rows_of(df.select("text", function(col("text")))))


def test_iso_8601_formats_parse_to_utc_timestamps(spark):
    expected = {
        "2024-03-10T10:00:00Z": datetime(2024, 3, 10, 10),
        "2024-01-01T23:30:00-05:00": datetime(2024, 1, 2, 4, 30),
        "2024-01-01T10:00:00+0530": datetime(2024, 1, 1, 4, 30),
        "2024-01-01T10:00:00+02": datetime(2024, 1, 1, 8),
        "2024-01-01T10:00:00.1234567Z": datetime(2024, 1, 1, 10, 0, 0, 123456),
        "2024-01-01T10:00:00,5": datetime(2024, 1, 1, 10, 0, 0, 500000),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 10:15Z": datetime(2024, 1, 1, 10, 15),
        "20240101T101500Z": datetime(2024, 1, 1, 10, 15),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert apply_column_function(spark, times.parse_instant, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    invalid_dates = [
        "2024-02-30T00:00:00Z",
        "2024-04-31T25:61:00Z",
        "0000-00-00T00:00:00Z",
    ]
    not_iso = [
        None,
        "",
        "pending",
        "now",
        "epoch",
        "2024",
        "10:30",
        "2024-1-1",
        "2024-01-01T00:00:00Z\n",
    ]
    assert set(
        apply_column_function(
            spark, times.parse_instant, invalid_dates + not_iso
        ).values()
    ) == {None}


_TIMEZONE_STRATEGY = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(9000, 1, 1), timezones=_TIMEZONE_STRATEGY
        ),
        min_size=20,
    )
)
def test_parsing_preserves_utc_timestamp_and_date(spark, timestamps):
    expected = {
        ts.isoformat(): ts.astimezone(timezone.utc).replace(tzinfo=None)
        for ts in timestamps
    }
    assert apply_column_function(spark, times.parse_instant, expected) == expected
    utc_dates = apply_column_function(
        spark, lambda text: times.to_utc_date(times.parse_instant(text)), expected
    )
    assert utc_dates == {text: ts.date() for text, ts in expected.items()}


def test_weeks_start_on_monday(spark):
    expected = {"2024-01-07": date(2024, 1, 1), "2024-01-08": date(2024, 1, 8)}
    assert (
        apply_column_function(
            spark, lambda text: times.week_start(text.cast("date")), expected
        )
        == expected
    )


def test_finite_number_parses_only_finite_decimal_strings(spark):
    expected = {"87": 87.0, "-0.5": -0.5, ".5": 0.5, "1e2": 100.0, " 7 ": 7.0}
    expected |= dict.fromkeys(
        [None, "", "n/a", "87%", "12,5", "NaN", "Infinity", "1e999", "12d", "0x1p3"]
    )
    assert apply_column_function(spark, values.finite_number, expected) == expected


def test_masking_keeps_only_ipv4_network_prefix(spark):
    expected = {
        "192.0.2.77": "192.0.2.0",
        "010.000.2.255": "010.000.2.0",
        "192.0.2.0": "192.0.2.0",
    }
    invalid = [
        None,
        "",
        "192.0.2.256",
        "192.0.2",
        "192.0.2.1:80",
        " 192.0.2.1",
        "192.0.2.1\n",
        "::1",
        "1.2.3.\u0664",
    ]
    expected |= dict.fromkeys(invalid)
    assert apply_column_function(spark, values.masked_address, expected) == expected


def test_surrogate_key_skips_nulls(spark):
    keys = apply_column_function(
        spark,
        lambda text: values.surrogate_key(lit("m1"), text, lit("t")),
        ["\u00e9", None],
    )
    assert keys == {
        "\u00e9": hashlib.md5("m1||\u00e9||t".encode()).hexdigest(),
        None: hashlib.md5(b"m1||t").hexdigest(),
    }


def test_parses_only_well_formed_json_object_arrays(spark):
    expected = {"[]": 0, ' [{"a": [1]}, {}]\n': 2, '[{"a": 1, "a": 2}]': 1}
    expected |= {
        '{"w": [{"a": 1}], "x": 1}': 1,
        '{"w": []}': 0,
        '{"w": [{"a": 1, "a": 2}]}': 1,
    }
    # Intentionally invalid inputs.
    unwrapped = [None, "", "null", "[", '[{"a": 1},', "[{}] x", "[{}]]", "[],[]"]
    unwrapped += ["[null]", "[{}, 1]", '["{}"]', "[{'a': 1}]"]
    wrapped = [
        "{}",
        '{"w": {}}',
        '{"w": "[]"}',
        '{"w": [{}, 1]}',
        '{"w": [{}]',
        '{"w": []}}',
        '{"W": []}',
    ]
    expected |= dict.fromkeys(
        [
            *unwrapped,
            *wrapped,
            '{"w": [{}], "x": tru}',
            '{"w": [{}, []]}',
            '{"w": [{}, null]}',
        ]
    )

    def count_objects(text):
        return array_size(
            json_text.parse_wrapped_object_array(text, "w", json_text.STRING_MAP_TYPE)
        )

    assert apply_column_function(spark, count_objects, expected) == expected


def test_get_string_field_returns_only_top_level_strings(spark):
    expected = {
        '{"name": "Caf\\u00e9 \\"1\\""}': 'Caf\u00e9 "1"',
        '{"name": ""}': "",
        '{"name": "7"}': "7",
    }
    invalid = [
        '{"name": 7}',
        '{"name": null}',
        '{"a": {"name": "x"}}',
        '[{"name": "x"}]',
    ]
    invalid += ['{"name": "x"', '{"name": "x"}y']
    expected |= dict.fromkeys(invalid)
    assert (
        apply_column_function(
            spark, lambda text: json_text.get_string_field(text, "name"), expected
        )
        == expected
    )


def test_set_json_fields_upserts_fields_and_preserves_others(spark):
    def reject_duplicate_keys(pairs):
        assert len(dict(pairs)) == len(pairs), "a member occurs twice"
        return dict(pairs)

    objects = [
        "{}",
        '{"a":[1,{"b":null}],"c":1.5}',
        '{"tag":"old"}',
        '{"x":{"tag":1},"tag":2,"y":null}',
    ]
    updated = apply_column_function(
        spark,
        lambda text: json_text.set_json_fields(text, tag=lit('a "$1"\n')),
        objects,
    )
    for before, after in updated.items():
        assert json.loads(after, object_pairs_hook=reject_duplicate_keys) == {
            **json.loads(before),
            "tag": 'a "$1"\n',
        }


def test_json_parsers_reject_trailing_text(spark):
    # Intentionally malformed JSON: trailing text must not be able to close the wrapper added during parsing.
    suffixes = [",[]] junk", ",[]]", ',[{"end": "end"}]]', ",{}] junk", ',[{"a": "']
    expected = {
        document + suffix: None
        for document in ('[{"a": 1}]', '{"w": [{}], "name": "x"}')
        for suffix in suffixes
    }
    assert (
        apply_column_function(
            spark,
            lambda text: json_text.parse_wrapped_object_array(
                text, "w", json_text.STRING_MAP_TYPE
            ),
            expected,
        )
        == expected
    )
    assert (
        apply_column_function(
            spark,
            lambda text: json_text.parse_object_array(text, "struct<a: string>"),
            expected,
        )
        == expected
    )
    assert (
        apply_column_function(
            spark, lambda text: json_text.get_string_field(text, "name"), expected
        )
        == expected
    )
