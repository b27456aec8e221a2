"""Join-based connected components that never collect a whole component or adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from martwright.llm.corpus import stored
from martwright.operators.joins import join_lookup
from martwright.sources.files import Location


def connected_components(links: DataFrame, scratch: Location) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `links` has the columns `a` and `b`. In each iteration, a node takes its smallest neighbour as
    its parent and is repointed to its grandparent, and its other edges are rewired to the parents
    of their endpoints (Liu and Tarjan, 2019). Path lengths halve until every component is a star.
    Each iteration is materialised in `scratch`, which must outlive the result.
    """
    edges = links.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    edges = stored(edges.filter("high != low").distinct(), "edges", scratch)
    changed = True
    while changed:
        parents = stored(
            edges.groupBy("high").agg(F.min("low").alias("up")), "parents", scratch
        )
        edges = stored(
            _contract_edges(edges.select("high", "low"), parents), "edges", scratch
        )
        changed = edges.agg(bool_or("moved")).first()[0]
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def find_tree_roots(parents: DataFrame, scratch: Location) -> DataFrame:
    """Compute `connected_components` for a forest, where each child has a single, smaller parent.

    Uses pointer jumping: each iteration is one join that points a node at its ancestor's ancestor.
    """
    nodes = stored(
        parents.toDF("node", "root").withColumn("at_top", lit(False)), "tree", scratch
    )
    while not nodes.filter("not at_top").isEmpty():
        ancestors = nodes.toDF("root", "above", "at_top")
        joined = join_lookup(nodes.drop("at_top"), ancestors, "root", "left")
        root = coalesce("above", "root")
        at_root = coalesce("at_top", lit(True))
        nodes = stored(
            joined.select("node", root, at_root).toDF(*nodes.columns), "tree", scratch
        )
    return nodes.drop("at_top")


def merge_components(
    roots: DataFrame, links: DataFrame, scratch: Location
) -> DataFrame:
    """Merge the components connected by `links` (pairs of roots) and return `node` and `root`."""
    merged = connected_components(links.toDF("a", "b"), scratch)
    joined = join_lookup(roots, merged.toDF("root", "new_root"), "root", "left")
    return joined.select("node", coalesce("new_root", "root").alias("root")).union(
        merged
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents, "high").join(
        parents.toDF("low", "low_up"), "low", "left"
    )
    is_parent_edge = col("low") == col("up")
    src = when(is_parent_edge, col("high")).otherwise(col("up"))
    dst = coalesce("low_up", "low")
    contracted = joined.filter(src != dst).select(
        greatest(src, dst).alias("high"),
        least(src, dst).alias("low"),
        (~is_parent_edge | col("low_up").isNotNull()).alias("moved"),
    )
    return contracted.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
