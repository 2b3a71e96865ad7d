"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit

from tracklake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node, where `root` is its component's minimum node.

    `edges` has two node columns. Each iteration attaches every node and its smaller neighbours to
    the smallest of them, and then to that node's parent. The loop converges when every component
    is a star, in a number of iterations logarithmic in the longest path (based on Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).

    Each iteration is materialized. This limits recomputation after an executor failure and lets
    Spark split the edges of a high-degree node across tasks in the joins.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("lower")
    )
    edges = edges.where(col("node") != col("lower"))
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("lower").alias("parent")))
        siblings = edges.join(parents, "node").where(col("lower") != col("parent"))
        parent_edges = parents.withColumn("moved", lit(False)).union(
            siblings.select("lower", "parent", lit(True))
        )
        ancestors = parent_edges.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        )
        edges = materialize(
            ancestors.groupBy(
                "node", coalesce("grandparent", "parent").alias("lower")
            ).agg(bool_or(col("moved") | col("grandparent").isNotNull()).alias("moved"))
        )
        if not edges.where("moved").count():
            return parents.toDF("node", "root")
