"""Connected components of a graph of links, by distributed contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.stored import stored


def _to_roots(forest: DataFrame) -> DataFrame:
    """Point every ``node`` of ``node, root`` at the root of its tree; each pass halves the depth."""
    while True:
        above = forest.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        higher = forest.join(above, "root", "left").select(
            "node", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")
        )
        moved = stored(higher, "forest")
        forest = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return forest


def relabel(pairs: DataFrame, forest: DataFrame | None, *columns: str) -> DataFrame:
    """Replace nodes in ``columns`` by their roots; nodes without one stand for themselves."""
    if forest is None:
        return pairs
    for name in columns:
        roots = forest.select(F.col("node").alias(name), F.col("root").alias("_root"))
        pairs = pairs.join(roots, name, "left").withColumn(name, F.coalesce("_root", name)).drop("_root")
    return pairs


def add_links(forest: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """Unite the components of ``forest`` that ``links`` (columns ``a, b``) connect.

    A forest has a row ``node, root`` for every node that is not a root
    itself; None is the forest without links.  In each pass every node hangs
    itself below its smallest neighbour, then links are redrawn between the
    roots until none is left.
    """
    while True:
        between = relabel(links, forest, "a", "b").filter("a != b")
        links = stored(between.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return forest
        hung = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        forest = _to_roots(hung if forest is None else forest.unionByName(hung))
