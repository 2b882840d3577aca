"""Column expressions that locate, extract and mask text spans.

They operate within a single row, without a shuffle or a Python worker, and run in near-linear time even on
multi-megabyte texts with many matches.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as (start, end, value). Matches must be non-empty.

    Spark does not expose match offsets, so end offsets are computed as a cumulative sum of match and gap lengths.
    """

    def to_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.when(
            F.size(values) > 0,
            F.zip_with(values, running_totals(segment_lengths), to_span),
        ).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def to_fixed_width(text: Column) -> Column:
    """Encode `text` as UTF-32 (four bytes per code point) for constant-time access by offset."""
    return F.encode(text, "UTF-32")


def excerpt(utf32_text: Column, start: Column, end: Column) -> Column:
    """Extract code points [start, end) from a text encoded by `to_fixed_width`, clamping the range to its bounds."""
    clamped_start = F.greatest(start, F.lit(0))
    span_bytes = F.substring(
        utf32_text, 4 * clamped_start + 1, 4 * (end - clamped_start)
    )
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")


def mask(text: Column, spans: Column, label_fn: Callable[[Column], Column]) -> Column:
    """Replace each span in `text` with `label_fn(span)`. Overlapping spans are merged and use the first span's label."""

    def replace_spans(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(excerpt(utf32_text, prev_end, span.start), span.label),
            )

        tail = excerpt(
            utf32_text,
            F.element_at(max_ends, -1),
            (F.length(utf32_text) / 4).cast("int"),
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def add_label(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            span.end.alias("end"),
            label_fn(span).alias("label"),
        )

    def apply_mask(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans.end, F.greatest)
        return bind(
            to_fixed_width(text),
            lambda utf32_text: bind(
                max_ends, lambda ends: replace_spans(utf32_text, sorted_spans, ends)
            ),
        )

    return F.when(
        F.size(spans) > 0, bind(F.sort_array(F.transform(spans, add_label)), apply_mask)
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def running_totals(lengths: Column) -> Column:
    """Return the cumulative sums of `lengths`, i.e. the end offsets of consecutive segments."""
    return _prefix_scan(lengths, lambda current, previous: current + previous)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers by recursive doubling; appending one by one is quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(bound_values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(bound_values) + 1).cast("int")),
            bound_values,
            scan_step,
        )

    return bind(values, scan)
