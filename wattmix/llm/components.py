"""Connected components of a document graph, computed in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from wattmix.llm.skew import join_lookup
from wattmix.sources.scratch import ScratchWorkspace


def connected_components(pairs: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Map each document in the (``doc_id``, ``other_id``) pairs to its component's minimum ID.

    The result has one row per non-root document, with the root (minimum) ID in ``other_id``.

    Each iteration sets a document's parent to its smallest neighbour and rewires every edge to the
    parents of its endpoints. The edge count never grows, and no adjacency lists are collected.
    """
    id_cols = ["doc_id", "other_id"]
    edges = pairs.select(greatest(*id_cols).alias("high"), least(*id_cols).alias("low"))
    edges = edges.filter(col("high") != col("low"))
    while True:
        parents = workspace.store(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        with_parents = join_lookup(
            edges, parents.toDF("low", "low_parent"), "low", "high", "left"
        )
        with_parents = join_lookup(with_parents, parents, "high", spread_by="low")
        # Pointer jumping: a child-parent edge becomes child-grandparent, which halves every path.
        src = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        dst = coalesce("low_parent", "low")
        rewired_edges = with_parents.select(
            greatest(src, dst).alias("high"),
            least(src, dst).alias("low"),
            ((src != col("high")) | (dst != col("low"))).alias("moved"),
        )
        edges = workspace.store(rewired_edges.filter(col("high") != col("low")))
        if edges.filter("moved").isEmpty():
            return parents.toDF(*id_cols)
        edges = edges.drop("moved")
