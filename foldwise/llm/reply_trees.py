"""Conversation branch selection from reply trees, using only DataFrame operations.

A messages table has the columns ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text``
and ``score``. Message ids are integers and only need to be unique within a conversation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullif,
    posexplode,
    struct,
    zeroifnull,
)

from foldwise.workspace import materialize_parquet

MESSAGE_KEYS = ["conv_id", "message_id"]


def link_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear message chains.

    Each row's parent is the previous row, and duplicates are kept. Rows are ordered by ``turn``
    (nulls last), then by role and text (nulls treated as empty). Other columns are ignored.
    """
    tie_breakers = (coalesce(name, lit("")) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), *tie_breakers
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_branches(messages: DataFrame, num_branches: int = 1) -> DataFrame:
    """Return the turns of the top ``num_branches`` root-to-leaf paths in each conversation.

    The result has ``conv_id``, ``branch`` (1-based rank), ``leaf_id``, ``score``, ``position``
    (0-based), ``role`` and ``text``. Paths are ranked by mean message score, with ties broken by
    longer path, then smaller leaf id. Traversal uses pointer doubling with self-joins, so a depth
    of n takes about log2(n) iterations, none of which shuffle the text.

    A null role or text becomes an empty string, and a null or NaN score becomes 0. Messages with a
    null in either id are dropped, and duplicate keys resolve to the highest-scoring message. A
    message with a null or missing parent is a root. Messages in or below a cycle have no root and
    are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    cleaned = materialize_parquet(_clean_messages(messages), "messages")
    levels = _build_ancestor_levels(cleaned)
    path_totals = levels[-1].where(isnull("ancestor"))

    parents = cleaned.select("conv_id", col("parent_id").alias("message_id"))
    leaves = path_totals.join(parents.distinct(), MESSAGE_KEYS, "left_anti").withColumn(
        "score", col("score") / col("length")
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("length"), "message_id"
    )
    ranked = leaves.withColumn("branch", F.row_number().over(rank_window))
    # Spark also applies this limit before the shuffle, so a very large tree does not cause skew.
    top_leaves = ranked.where(col("branch") <= num_branches)

    path_cols = ["conv_id", "branch", "leaf_id", "score"]
    path_nodes = top_leaves.withColumns(
        {"leaf_id": col("message_id"), "position": col("length") - 1}
    ).select(*path_cols, "message_id", "position")
    # Apply the longest jumps first, so a short path stays a single row until the last joins.
    for level in reversed(range(len(levels) - 1)):
        ancestors = (
            levels[level].where(isnotnull("ancestor")).select(*MESSAGE_KEYS, "ancestor")
        )
        node_and_ancestor = posexplode(array_compact(array("message_id", "ancestor")))
        path_nodes = (
            path_nodes.join(ancestors, MESSAGE_KEYS, "left")
            .select(
                *path_cols, "position", node_and_ancestor.alias("jumped", "message_id")
            )
            .withColumn("position", col("position") - col("jumped") * 2**level)
        )
    turns = path_nodes.join(cleaned.select(*MESSAGE_KEYS, "role", "text"), MESSAGE_KEYS)
    return turns.select(*path_cols, "position", "role", "text")


def _clean_messages(messages: DataFrame) -> DataFrame:
    content = struct(
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        col("parent_id").cast("long").alias("parent_id"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return (
        messages.where(isnotnull("conv_id") & isnotnull("message_id"))
        .groupBy("conv_id", col("message_id").cast("long").alias("message_id"))
        .agg(F.max(content).alias("content"))
        .select(*MESSAGE_KEYS, "content.*")
    )


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where level k holds each message's ``ancestor`` 2**k steps up.

    ``ancestor`` is null past the root. ``length`` and ``score`` are summed from the message up to,
    but excluding, that ancestor. In the last level, only messages with no path to a root still
    have an ancestor.
    """
    level = messages.select(
        *MESSAGE_KEYS,
        col("parent_id").alias("ancestor"),
        lit(1).cast("long").alias("length"),
        "score",
    )
    levels, prev_unresolved_count = [level], None
    while True:
        unresolved = level.where(isnotnull("ancestor"))
        unresolved_count = unresolved.count()
        if unresolved_count in (0, prev_unresolved_count):
            return levels
        ancestors = level.toDF(
            "conv_id", "ancestor", "next_ancestor", "next_length", "next_score"
        )
        doubled = unresolved.join(ancestors, ["conv_id", "ancestor"], "left").select(
            *MESSAGE_KEYS,
            col("next_ancestor").alias("ancestor"),
            (col("length") + zeroifnull("next_length")).alias("length"),
            (col("score") + zeroifnull("next_score")).alias("score"),
        )
        level = materialize_parquet(
            doubled.unionByName(level.where(isnull("ancestor"))), "ancestors"
        )
        levels.append(level)
        prev_unresolved_count = unresolved_count
