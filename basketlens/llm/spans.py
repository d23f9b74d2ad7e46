"""Column expressions for finding, formatting and redacting regex matches in text.

A span is a struct with ``start``, ``end`` and ``kind``.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.llm.arrays import index_range, let, prefix_scan

CONTEXT_CHARS = 32


def find_matches(text: Column, pattern: str, hint: str | None = None) -> Column:
    """Find the leftmost non-overlapping matches of a pattern that cannot match the empty string.

    Each match has ``start``, ``end``, ``value``, and ``before`` and ``after`` context that stops at
    the adjacent matches. ``hint`` is a cheaper prefilter pattern that must occur in every match;
    texts without it are skipped. Spark does not return match offsets, so they are computed as
    cumulative sums of the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    prefiltered = text if hint is None else F.when(text.rlike(hint), text).otherwise("")
    return let(F.regexp_extract_all(prefiltered, F.lit(pattern), 0), locate_matches)


def span(match: Column, kind: Column | str) -> Column:
    """Build a span from any struct with ``start`` and ``end`` fields."""
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans share the first marker."""

    def replace_spans(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return F.array_join(
                F.transform(index_range(start, stop), lambda i: chars[i]), ""
            )

        def render_segment(current_span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            marker = F.concat(F.lit("["), F.upper(current_span["kind"]), F.lit("]"))
            segment = F.concat(slice_text(prev_end, current_span["start"]), marker)
            return F.when(current_span["start"] >= prev_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: let(
                F.split(text, ""),
                lambda chars: replace_spans(chars, sorted_spans, max_ends),
            ),
        )

    return F.when(F.size(spans) > 0, let(F.sort_array(spans), redact_sorted)).otherwise(
        text
    )
