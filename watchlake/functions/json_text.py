"""Strict JSON parsing and field updates for JSON objects.

`from_json` stops after the first value and accepts a single object as an array. This module parses each
document as the first element of `[<document>, <sentinel>]`. Truncation or trailing content breaks that
wrapper, so a single parse both validates and decodes the document. The sentinel contains a random
token so that a document cannot forge the end of the wrapper.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_filter,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Schema for objects with unknown fields: scalars are parsed as strings, nested values as JSON strings.
STRING_MAP_TYPE = "map<string, string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = f"end{uuid.uuid4().hex}"


def build_string_struct_type(field_names: Iterable[str]) -> str:
    """Build the DDL for a struct with the given fields, all typed as strings."""
    return "struct<" + ", ".join(f"`{name}`: string" for name in field_names) + ">"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def _build_sentinel_value(data_type: DataType) -> object:
    """Build a value of `data_type` that contains the sentinel. All leaf types must accept strings."""
    if isinstance(data_type, ArrayType):
        return [_build_sentinel_value(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {data_type[0].name: _build_sentinel_value(data_type[0].dataType)}
    return (
        {"end": _build_sentinel_value(data_type.valueType)}
        if isinstance(data_type, MapType)
        else _END_SENTINEL
    )


def _parse_strict(document: Column, data_type: str) -> Column:
    wrapped_json = concat(
        lit("["),
        document,
        lit(f",{json.dumps(_build_sentinel_value(DataType.fromDDL(data_type)))}]"),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & get(parsed, 1).cast("string").contains(_END_SENTINEL),
            parsed[0],
        )

    return _bind_once(
        from_json(wrapped_json, f"array<{data_type}>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def _nullify_if_any_null(objects: Column) -> Column:
    return _bind_once(
        objects, lambda items: when(forall(items, lambda item: item.isNotNull()), items)
    )


def parse_object_array(document: Column, object_type: str) -> Column:
    """Parse a single complete JSON array of objects, returning null for any other input."""
    return _nullify_if_any_null(_parse_strict(document, f"array<{object_type}>"))


def parse_wrapped_object_array(
    document: Column, wrapper_key: str, object_type: str
) -> Column:
    """Parse like `parse_object_array`, but also accept an array nested in an object under `wrapper_key`."""
    nested_array = _parse_strict(
        document, f"struct<`{wrapper_key}`: array<{object_type}>>"
    )[wrapper_key]
    return when(
        document.rlike(r"^\s*\{"), _nullify_if_any_null(nested_array)
    ).otherwise(parse_object_array(document, object_type))


def get_string_field(document: Column, name: str) -> Column:
    """Return a top-level field of a single complete JSON object if it is a string, otherwise null."""
    field = _parse_strict(document, f"struct<`{name}`: variant>")[name]
    return _bind_once(
        field,
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )


def set_json_fields(json_object: Column, **fields: Column) -> Column:
    """Add or replace `fields` in a compact JSON object string, preserving all other fields."""
    field_names = list(fields)
    other_fields = map_filter(
        from_json(json_object, "map<string, variant>"),
        lambda name, _: ~name.isin(field_names),
    )
    may_have_key_conflict = json_object.rlike(
        '"(?:' + "|".join(map(re.escape, field_names)) + ')":'
    )
    base_json = coalesce(
        when(may_have_key_conflict, to_json(other_fields)), json_object
    )
    json_prefix = regexp_replace(regexp_replace(base_json, r"\}\z", ","), r"^\{,", "{")
    new_fields_json = to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    return concat(json_prefix, substr(new_fields_json, lit(2)))
