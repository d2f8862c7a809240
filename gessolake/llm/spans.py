"""Find and replace text spans using Spark's built-in functions.

Positions are 0-based code point offsets with exclusive ends. Spark can list a pattern's matches and
the gaps between them, but not their positions, so these are computed from cumulative lengths.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from gessolake.llm.corpus import let

CONTEXT_LENGTH = 32


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(levels, items, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their ``start``, ``end`` and ``value``.

    ``before`` and ``after`` each hold up to ``CONTEXT_LENGTH`` characters of context, stopping at
    the adjacent match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_LENGTH)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_LENGTH)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern)).otherwise(values)
        return let(gaps, lambda bound_gaps: build_spans(values, bound_gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``label(span)``. ``spans`` must be sorted by start.

    Overlapping spans are merged and take the label of the first.
    """

    def rebuild_text(state: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing is cheap regardless of text length.
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                substring(state["wide"], 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def max_end_before(i: Column) -> Column:
            return coalesce(get(state["covered"], i - 1), lit(0))

        segments = transform(
            state["spans"],
            lambda span, i: when(
                span["start"] >= max_end_before(i),
                concat(slice_text(max_end_before(i), span["start"]), label(span)),
            ),
        )
        suffix = substr(text, max_end_before(size(state["spans"])) + 1)
        return concat(array_join(segments, ""), suffix)

    def apply_replacements(bound_spans: Column) -> Column:
        max_ends = prefix_scan(
            transform(bound_spans, lambda span: span["end"]), greatest
        )
        utf32_text = encode(text, "UTF-32")
        state = struct(
            bound_spans.alias("spans"),
            max_ends.alias("covered"),
            utf32_text.alias("wide"),
        )
        return when(size(bound_spans) > 0, let(state, rebuild_text)).otherwise(text)

    return let(spans, apply_replacements)
