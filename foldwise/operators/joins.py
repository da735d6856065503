"""Broadcast or salted joins between a large, skewed table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from foldwise.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    The lookup is scanned first to estimate its size, so it should be materialized or cheap to
    compute. A small lookup is broadcast; otherwise the tables are shuffled and skewed keys are
    salted. With no join keys, the lookup's single row is added to every row.
    """
    if not keys:
        lookup_struct = lookup_df.select(struct("*")).scalar()
        return df.withColumn("_lookup", lookup_struct).select(*df.columns, "_lookup.*")
    lookup_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= max_broadcast_bytes:
        return _null_safe_join(df, broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with salting, splitting each skewed key into buckets of about the average task size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = materialize(df.groupBy(*keys).agg(count("*").alias("_rows")))
    rows_per_task = max(
        1, (key_counts_df.agg(F.sum("_rows")).first()[0] or 0) / num_partitions
    )
    # Fewer than `num_partitions` keys can exceed `rows_per_task`, which bounds the broadcast size.
    skewed_keys_df = broadcast(
        key_counts_df.where(col("_rows") > rows_per_task).select(
            *keys, ceil(col("_rows") / rows_per_task).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = _null_safe_join(df, skewed_keys_df, keys, "left").select(
        *df.columns, pmod(xxhash64(*df.columns), num_salts).alias("_salt")
    )
    salted_lookup_df = _null_safe_join(lookup_df, skewed_keys_df, keys, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return _null_safe_join(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
