"""Connected components for graphs that consist mostly of star subgraphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from farewind.llm.support.staging import StageFn
from farewind.operators.joins import lookup_join


def find_component_roots(edge_list: DataFrame, stage: StageFn) -> DataFrame:
    """Map each non-root ``node`` in the two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Each iteration points every node at its smallest neighbour, hooks its other smaller neighbours onto that one, and
    halves path lengths by pointer jumping. It runs until every component is a star, with no iteration limit.
    """
    endpoint_cols = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("root")
    edges = stage(
        edge_list.select(*endpoint_cols, lit(True).alias("moved")).filter(
            "node != root"
        )
    )
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        hooked_edges = lookup_join(edges, parents, ["node"]).filter("root != parent")
        grandparents = parents.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        shortcut_edges = lookup_join(parents, grandparents, ["parent"], "left").select(
            "node",
            coalesce("grandparent", "parent").alias("root"),
            col("grandparent").isNotNull().alias("moved"),
        )
        edges = stage(
            shortcut_edges.union(
                hooked_edges.select("root", "parent", lit(True)).distinct()
            )
        )
    return edges.select("node", "root")
