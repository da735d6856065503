"""Connected components of a graph stored as an edge list.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode

from foldwise.workspace import materialize_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, given edges between integer ids ``node`` and ``other``.

    A component is identified by its smallest node, which has no output row itself. Large-star and
    small-star steps alternate until every node points to that root; even a chain of n nodes
    converges in about log2(n) iterations. Adjacency lists are never built, and every iteration is
    materialized.
    """
    edges = materialize_parquet(
        _canonicalize_edges(input_edges.select("node", "other")), "links"
    )
    while not _is_star_forest(edges):
        symmetric = edges.union(edges.select("other", "node"))
        to_larger = symmetric.where(col("other") > col("node"))
        edges = materialize_parquet(
            _canonicalize_edges(
                _join_min_neighbours(to_larger, _find_min_neighbours(symmetric))
            ),
            "links",
        )
        min_neighbours = _find_min_neighbours(edges)
        edges = materialize_parquet(
            _canonicalize_edges(
                _join_min_neighbours(edges, min_neighbours).union(min_neighbours)
            ),
            "links",
        )
    return edges.withColumnRenamed("other", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node > other``, dropping self-loops and duplicates."""
    src, dst = map(col, edges.columns)
    oriented = edges.where(src != dst).select(greatest(src, dst), least(src, dst))
    return oriented.toDF("node", "other").distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize so the next join has two plain inputs and Spark can split skewed partitions.
    min_neighbour = F.min(least("node", "other")).alias("least")
    return materialize_parquet(edges.groupBy("node").agg(min_neighbour), "neighbours")


def _join_min_neighbours(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    return edges.join(min_neighbours, "node").select("other", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both incoming and outgoing edges."""
    nodes = edges.select(posexplode(array("other", "node")).alias("points", "id"))
    degrees = nodes.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.where((col("points") == 1) & (col("links") > 1)).isEmpty()
