"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from shelfcast.llm.corpus import salted_join, stored, with_group_summary


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node id reachable from it.

    `edge_list` has two id columns. The smallest node of each component is omitted from the output.
    Nulls, self-loops and duplicate edges are ignored. The number of iterations is logarithmic in
    component size. Neighbours are aggregated rather than collected, so high-degree nodes are safe.
    """
    edges = stored(_orient_edges(edge_list.toDF("node", "other")), "links")
    while not _is_star_forest(edges):
        # Connect each node's larger (large-star), then smaller (small-star) neighbours to its minimum.
        symmetric = _with_min_neighbour(edges.union(edges.select("other", "node")))
        larger = symmetric.where(col("other") > col("node"))
        large_star = _with_min_neighbour(
            larger.select("other", least("node", "least")).toDF("node", "other")
        )
        endpoints = explode(array("node", "other"))
        edges = stored(
            _orient_edges(large_star.select(endpoints, "least").toDF("node", "other")),
            "links",
        )
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, column: str, spread_by: str | None = None
) -> DataFrame:
    """Replace each node id in `column` with its component id. Isolated nodes keep their own id.

    If `column` is skewed, salt the join by setting `spread_by` to a column that varies within a key.
    """
    lookup = components.toDF(column, "_component")
    if spread_by:
        joined = salted_join(df, lookup, column, spread_by, "left")
    else:
        joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_component", column)).select(df.columns)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_summary(edges, "node", "other", F.min("other").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has no other incident edge."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "id"))
    nodes = endpoints.groupBy("id").agg(
        ((F.min("side") == 0) & (count("*") > 1)).alias("busy")
    )
    return nodes.where("busy").count() == 0
