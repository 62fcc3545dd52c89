"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklens.sources.tables import write_version


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node next to it.

    ``edges`` has rows (a, b) with a > b.  The larger star moves the larger
    neighbours of each node, the smaller star the node and its smaller ones.
    The smallest neighbours are written before they are joined back, which
    lets Spark split the edges of a node that has very many.
    """
    if larger:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    least = write_version(least, edges.sparkSession, "component_roots")
    found = edges.join(least, "a")
    if larger:
        moved = found.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = found.select(F.inline(F.array(
            F.struct(F.col("b").alias("a"), F.col("root").alias("b")), F.struct("a", F.col("root").alias("b")))))
    return write_version(moved.filter("a > b").distinct(), edges.sparkSession, "component_edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``edges`` (a, b).

    Alternates two kinds of steps, each linear in the edges, until every node
    hangs on its root; that takes a number of rounds that grows with the
    logarithm of the longest chain.  A smallest node has a row, too.
    """
    spark = edges.sparkSession
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    current, before = write_version(current, spark, "component_edges"), None
    while True:
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, current = state, _star(_star(current, larger=True), larger=False)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
