"""Deduplicate runs of lines across a corpus using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from foldwise.llm.corpus import deduplicate_documents, select_id_and_text, named
from foldwise.llm.spans import evaluate_once

WINDOW_LINES = 3
TRIM_CHARACTERS = " \t\r"


def deduplicate_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed``.

    Sliding windows of ``window`` lines are compared by a 128-bit hash, ignoring blank lines and
    leading or trailing spaces, tabs and carriage returns. A window is a duplicate if an identical
    one starts in a document with a smaller id, or earlier in the same document. All lines covered
    by a duplicate window are removed, including blank lines inside it. ``removed`` lists the
    merged spans as zero-based ``start`` and ``end`` (exclusive) line numbers.

    Documents shorter than a window or without duplicates are unchanged. A null or empty text
    yields an empty string with 0 lines. Rows with a null id are dropped, duplicate ids count once,
    and other columns are ignored (see :mod:`foldwise.llm.corpus`).
    """
    corpus = deduplicate_documents(select_id_and_text(docs))
    joined = corpus.join(_find_first_occurrences(corpus, window), "doc_id", "left")
    dedup_result = _deduplicate_lines(col("text"), col("firsts"), window)
    return joined.select("doc_id", inline(array(dedup_result)))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate lines as in :func:`deduplicate_lines`, preserving all columns.

    Documents that lose all their non-blank lines are dropped. For other modified documents,
    ``n_chars`` is recomputed if the column exists. The rest, including null texts, are unchanged.
    """
    corpus = deduplicate_documents(docs)
    rows = corpus.select("doc_id", struct(*map(named, docs.columns)).alias("row"))
    dedup_result = _deduplicate_lines(
        coalesce(col("row.text"), lit("")), col("firsts"), window
    )
    deduplicated = rows.join(
        _find_first_occurrences(select_id_and_text(corpus), window), "doc_id", "left"
    ).select("row", inline(array(dedup_result)))
    is_modified = col("n_removed") > 0
    updates = {"text": col("text"), "n_chars": length("text")}

    def build_output_column(name: str, dtype: str) -> Column:
        original = col("row")[name]
        updated = (
            when(is_modified, updates[name].cast(dtype)).otherwise(original)
            if name in updates
            else original
        )
        return updated.alias(name)

    filtered = deduplicated.where(
        ~is_modified | (btrim("text", lit(TRIM_CHARACTERS + "\n")) != "")
    )
    return filtered.select(
        *(build_output_column(name, dtype) for name, dtype in docs.dtypes)
    )


def _find_first_occurrences(corpus: DataFrame, window: int) -> DataFrame:
    """Return the indices of each document's first-occurrence windows as ``firsts``.

    All other windows are duplicates. Tracking first occurrences avoids a join on the hash, and
    partial aggregation reduces a frequent window to one row per task before the shuffle.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")

    def hash_windows(lines: Column) -> Column:
        return transform(
            _index_range(size(lines) - window + 1),
            lambda i: unhex(
                md5(concat_ws("\n", *(lines[i + k] for k in range(window))))
            ),
        )

    nonblank_lines = F.filter(
        transform(split("text", "\n"), _trim_line), lambda line: line != ""
    )
    return (
        corpus.select(
            "doc_id",
            posexplode(evaluate_once(nonblank_lines, hash_windows)).alias(
                "number", "hash"
            ),
        )
        .groupBy("hash")
        .agg(F.min(struct("doc_id", "number")).alias("first"))
        .groupBy(col("first.doc_id").alias("doc_id"))
        .agg(collect_list("first.number").alias("firsts"))
    )


def _deduplicate_lines(text: Column, first_occurrences: Column, window: int) -> Column:
    def find_duplicate_indices(nonblank_indices: Column) -> Column:
        window_indices = _index_range(size(nonblank_indices) - window + 1)
        duplicate_windows = array_except(
            window_indices, coalesce(first_occurrences, _index_range(lit(0)))
        )
        line_ranges = transform(
            duplicate_windows,
            lambda i: sequence(nonblank_indices[i], nonblank_indices[i + window - 1]),
        )
        return array_distinct(flatten(line_ranges))

    def deduplicate(lines: Column) -> Column:
        line_indices = _index_range(size(lines))
        nonblank_indices = F.filter(line_indices, lambda i: _trim_line(lines[i]) != "")

        def remove_lines(removed_indices: Column) -> Column:
            remaining_lines = transform(
                array_except(line_indices, removed_indices), lambda i: lines[i]
            )
            return struct(
                array_join(remaining_lines, "\n").alias("text"),
                when(text == "", 0)
                .otherwise(size(lines))
                .cast("long")
                .alias("n_lines"),
                size(removed_indices).cast("long").alias("n_removed"),
                _consecutive_runs(removed_indices).alias("removed"),
            )

        return evaluate_once(
            evaluate_once(nonblank_indices, find_duplicate_indices), remove_lines
        )

    return evaluate_once(split(text, "\n"), deduplicate)


def _consecutive_runs(sorted_indices: Column) -> Column:
    """Collapse consecutive integers in a sorted array into ``[start, end)`` spans."""
    starts = F.filter(
        sorted_indices, lambda n, i: ~get(sorted_indices, i - 1).eqNullSafe(n - 1)
    )
    inclusive_ends = F.filter(
        sorted_indices, lambda n, i: ~get(sorted_indices, i + 1).eqNullSafe(n + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(TRIM_CHARACTERS))


def _index_range(end: Column) -> Column:
    """Return the integers in ``[0, end)``, or an empty array if ``end`` is not positive."""
    return when(end > 0, sequence(lit(0), end - 1)).otherwise(
        array().cast("array<int>")
    )
