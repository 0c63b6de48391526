"""Detection and redaction of PII spans in documents, using only built-in functions and no shuffle."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    decode,
    encode,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from watchlake.llm.arrays import element_or_zero, bind_once, prefix_scan
from watchlake.llm.joins import get_unique_column_name
from watchlake.llm.pii.candidates import PII_KINDS, describe, generate_candidates
from watchlake.llm.pii.model import SpanModel, default_span_model
from watchlake.operators.frames import with_column_no_pushdown


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, output: str = "spans"
) -> DataFrame:
    """Detect PII spans in `text` and store them in the column `output`, replacing it if it exists.

    A span has `kind`, `start` and `end` (code points, end exclusive), the model probability `chance`, and
    `validated`. Validated spans, such as card numbers that pass the Luhn check, are always kept. Others are
    kept if they meet their kind's threshold and are not contained in another selected span. For equal ranges,
    validated spans take priority, then higher probability. Spans are sorted by start, then in `PII_KINDS` order.

    Null or empty text has no spans, and text is scanned in full. Rows are processed independently, so null
    ids, duplicate rows and other columns pass through. Empty input produces empty output.
    """
    model = model or default_span_model(documents.sparkSession)
    temp_col = get_unique_column_name(documents, "candidates")
    candidates = col(temp_col)
    thresholds = lit(list(model.thresholds))
    scored_fields_sql = f"candidate.start, candidate.end, candidate.kind, candidate.validated, {model.chance_sql} AS chance"
    steps = (
        transform(generate_candidates(coalesce("text", lit(""))), describe),
        expr(f"transform({temp_col}, candidate -> struct({scored_fields_sql}))"),
        _filter_outermost_spans(
            F.filter(
                candidates,
                lambda span: span["validated"]
                | (span["chance"] >= thresholds[span["kind"]]),
            )
        ),
        _sort_spans_by_start(candidates),
    )
    for step in steps:
        documents = with_column_no_pushdown(documents, temp_col, step)
    return (
        documents
        if temp_col == output
        else documents.drop(output).withColumnRenamed(temp_col, output)
    )


def redact_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. All rows are kept, and null text stays null.
    """
    temp_col = get_unique_column_name(documents, "spans")
    annotated_df = find_personal_data(documents, model, temp_col)
    text, spans = col("text"), col(temp_col)
    return annotated_df.withColumn(
        "text", when(size(spans) > 0, _replace_spans(text, spans)).otherwise(text)
    ).drop(temp_col)


def _sort_spans_by(spans: Column, key: Callable[[Column], Column]) -> Column:
    return sort_array(
        transform(
            spans, lambda span: struct(key(span).alias("key"), span.alias("span"))
        )
    )["span"]


def _filter_outermost_spans(spans: Column) -> Column:
    """Drop spans that are contained in another span, unless they are validated."""

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, index: span["validated"]
                | (span["end"] > element_or_zero(max_ends, index - 1)),
            )

        return bind_once(prefix_scan(sorted_spans["end"], greatest), filter_by_max_end)

    def sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], ~span["validated"], -span["chance"])

    return bind_once(_sort_spans_by(spans, sort_key), drop_nested)


def _sort_spans_by_start(spans: Column) -> Column:
    def with_kind_name(span: Column) -> Column:
        kind = lit(list(PII_KINDS))[span["kind"]].alias("kind")
        return struct(
            kind,
            *(
                span[field].alias(field)
                for field in ("start", "end", "chance", "validated")
            ),
        )

    return transform(
        _sort_spans_by(spans, lambda span: struct(span["start"], span["kind"])),
        with_kind_name,
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace sorted `spans` in `text` with placeholders, slicing it as UTF-32 for constant-time offset lookups."""

    def redact(precomputed: Column) -> Column:
        def slice_gap(index: Column, stop: Column) -> Column:
            start = element_or_zero(precomputed["reaches"], index - 1)
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            gap_bytes = concat(
                lit(BOM_UTF32_BE),
                substring(precomputed["wide"], 4 * start + 1, 4 * (stop - start)),
            )
            return decode(gap_bytes, "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            placeholders = create_map(
                *(
                    lit(item)
                    for kind in PII_KINDS
                    for item in (kind, f"[{kind.upper()}]")
                )
            )
            is_disjoint = span["start"] >= element_or_zero(
                precomputed["reaches"], index - 1
            )
            return when(
                is_disjoint,
                concat(slice_gap(index, span["start"]), placeholders[span["kind"]]),
            )

        trailing_text = slice_gap(size(spans), length(text))
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    utf32_bytes = encode(text, "UTF-32")
    max_ends = prefix_scan(spans["end"], greatest)
    return bind_once(
        struct(utf32_bytes.alias("wide"), max_ends.alias("reaches")), redact
    )
