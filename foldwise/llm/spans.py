"""Column expressions for spans: half-open ranges of text to be removed."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Word and UTF-8 byte offsets are 0-based. A text's spans are sorted, disjoint and non-adjacent.
SPANS_TYPE = (
    "array<struct<start_word: int, end_word: int, start_byte: int, end_byte: int>>"
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if array lambdas use it."""
    return transform(array(value), lambda x: func(x))[0]


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by the spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.start_word,
    )


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are overlapping or adjacent."""

    def sort_boundaries(word_field: str, byte_field: str) -> Column:
        return sort_array(
            transform(
                spans,
                lambda s: struct(
                    s[word_field].alias("word"), s[byte_field].alias("byte")
                ),
            )
        )

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a start past the previous end marks a gap.
        def has_gap_before(i: Column) -> Column:
            return coalesce(get(starts, i).word > get(ends, i - 1).word, lit(True))

        return zip_with(
            F.filter(starts, lambda _, i: has_gap_before(i)),
            F.filter(ends, lambda _, i: has_gap_before(i + 1)),
            lambda start, end: struct(start.word, end.word, start.byte, end.byte),
        )

    boundaries = array(
        sort_boundaries("start_word", "start_byte"),
        sort_boundaries("end_word", "end_byte"),
    )
    return evaluate_once(boundaries, lambda pair: merge(pair[0], pair[1])).cast(
        SPANS_TYPE
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from the text, preserving the rest, including surrounding separators."""
    starts = concat(array(lit(0)), spans.end_byte)
    ends = concat(spans.start_byte, array(octet_length(text)))

    def extract_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    remaining_text = array_join(
        evaluate_once(text.cast("binary"), extract_segments), ""
    )
    return when(size(spans) > 0, remaining_text).otherwise(text)
