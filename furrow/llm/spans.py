"""Text spans as arrays of (``kind``, ``start``, ``end``), with code point offsets and an exclusive end.

All helpers are row-level expressions made of built-in Spark functions, and none rescans the text for each span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK, _NOT_THE_MARK = "\x01", "\x02"
_CONTEXT_CHARS = 40
_SCAN_BLOCK_SIZE = 128


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches: ``start``, ``end``, ``value`` and preceding context (``before``)."""
    delimited = F.regexp_replace(
        F.replace(text, F.lit(_MARK), F.lit(_NOT_THE_MARK)),
        pattern,
        f"{_MARK}$0{_MARK}",
    )

    def build_matches(parts: Column, ends: Column) -> Column:
        def build_match(index: Column) -> Column:
            preceding_text = F.concat_ws(
                "", *(F.get(parts, index - lag) for lag in (3, 2, 1))
            )
            return F.struct(
                F.get(ends, index - 1).alias("start"),
                F.get(ends, index).alias("end"),
                F.get(parts, index).alias("value"),
                F.substring(preceding_text, -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                    "before"
                ),
            )

        return F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2)), build_match
        )

    def extract_matches(parts: Column) -> Column:
        ends = _prefix_scan(
            F.transform(parts, lambda part: F.length(part)), lambda acc, x: acc + x
        )
        return F.when(
            F.size(parts) > 1, let(ends, lambda bound: build_matches(parts, bound))
        ).otherwise(F.array())

    return let(F.split(delimited, _MARK), extract_matches)


def make_span(kind: Column, location: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        location["start"].alias("start"),
        location["end"].alias("end"),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans share the placeholder of the first."""
    sortable = F.transform(
        spans, lambda span: F.struct(span["start"], -span["end"], span.alias("span"))
    )
    spans_by_start = F.sort_array(sortable)["span"]

    def build_masked_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def mask_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap_text = F.array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            return F.when(
                span["start"] >= prev_end,
                F.concat(gap_text, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, mask_span), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    def apply_masks(sorted_spans: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("characters"),
            _prefix_scan(sorted_spans["end"], F.greatest).alias("reached"),
        )
        return let(
            inputs,
            lambda bound: build_masked_text(
                bound["characters"], sorted_spans, bound["reached"]
            ),
        )

    return F.when(F.size(spans) > 0, let(spans_by_start, apply_masks)).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of a non-empty array, in blocks because each append copies the array."""

    def last_or_zero(values: Column) -> Column:
        return F.coalesce(F.get(values, F.size(values) - 1), F.lit(0))

    def append_combined(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(last_or_zero(acc), value)))

    def scan(values: Column) -> Column:
        def scan_block(acc: Column, block_start: Column) -> Column:
            block = F.slice(values, block_start, _SCAN_BLOCK_SIZE)
            scanned = F.aggregate(block, F.array(last_or_zero(acc)), append_combined)
            return F.concat(acc, F.slice(scanned, 2, _SCAN_BLOCK_SIZE))

        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
        return F.aggregate(block_starts, F.array().cast("array<int>"), scan_block)

    return let(numbers, scan)
