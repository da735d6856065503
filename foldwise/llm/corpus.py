"""Input contract and shared helpers for document tables.

Every document operator takes a table with an integer ``doc_id`` and a string ``text``, and applies
the same rules to it:

* Rows with a null ``doc_id`` are dropped.
* Rows are deduplicated by ``doc_id``, keeping the row whose text sorts last.
* Null text is treated as an empty string. Texts are never truncated.
* Extra columns do not affect the result, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from foldwise.llm.arrays import split_text_batches
from foldwise.parallel import ensure_parallelism
from foldwise.sources.tables import table_path
from foldwise.workspace import materialize_parquet

# At this limit, the broadcast hash table is about 60 MB.
MAX_BROADCAST_IDS = 1 << 20

# Maps each array of texts to a boolean mask, in the same order.
TextPredicate = Callable[[Iterator[pa.Array]], Iterator[np.ndarray]]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null key, and keep the row with the greatest ``order_col`` per key.

    Key uniqueness is checked first, so a table without duplicates is not shuffled.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("copies")).where("copies > 1").isEmpty():
        return df
    row_struct = struct(*map(named, df.columns))
    top_row = max_by(row_struct, struct(order_col, xxhash64(to_json(row_struct))))
    return df.groupBy(key).agg(top_row.alias("row")).select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, preserving all columns."""
    return deduplicate_by_key(docs, "doc_id", "text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), _text_or_empty().alias("text"))


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one non-null ``doc_id`` and ``text`` per document, partitioned to use all cores."""
    return deduplicate_documents(ensure_parallelism(select_id_and_text(docs)))


def filter_by_text(
    df: DataFrame, predicate: TextPredicate, batch_bytes: int
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``, preserving all columns. Does not shuffle.

    The predicate receives only the texts, with nulls replaced by empty strings, in batches of at
    most ``batch_bytes`` or one oversized text.
    """

    def apply_predicate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = split_text_batches(
            (pa.record_batch({"text": text}) for text in arrays), batch_bytes
        )
        return map(pa.array, predicate(batch["text"] for batch in batches))

    # Mark as nondeterministic to prevent filter pushdown below a shuffle meant to parallelize it.
    predicate_udf = arrow_udf(apply_predicate, "boolean").asNondeterministic()
    return df.where(predicate_udf(_text_or_empty()))


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns.

    The rejected ids are materialized and counted first. Up to ``max_broadcast_ids`` are broadcast
    to avoid shuffling the text; larger sets use a sort-merge join, with the same result.
    """
    rejected_ids = materialize_parquet(rejected.select("doc_id"), "rejected")
    join_hint = "broadcast" if rejected_ids.count() <= max_broadcast_ids else "merge"
    filtered = deduplicate_documents(docs).join(
        rejected_ids.hint(join_hint), "doc_id", "left_anti"
    )
    return filtered.select(*map(named, docs.columns))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
