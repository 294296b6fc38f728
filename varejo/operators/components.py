"""Connected components of a large graph in a logarithmic number of rounds.

Each round alternates two star steps.  The large-star step links every larger
neighbour of a node to the smallest node it sees; the small-star step does the same
for the smaller neighbours and the node itself.  Components shrink to stars around
their smallest node in a number of rounds that grows with the logarithm of their
diameter.  A step is one aggregate, which combines on the map side, and one equi-join,
which adaptive execution can split at a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame) -> DataFrame:
    """Each link's far end with the smallest node that the near end sees."""
    seen = links.groupBy(F.col("a").alias("near")).agg(F.min("b").alias("low"))
    return links.join(seen, F.col("a") == F.col("near")).select("a", "b", F.least("a", "low").alias("low"))


def _links(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Links ``a``-``b`` made of several pairs of columns of each row."""
    pairs = [F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ends]
    return rows.select(F.inline(F.array(*pairs)))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of one orderable type).

    The component is its smallest node.  Links from a node to itself keep the node;
    links with a NULL end are ignored; repeated links count once.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(a.alias("a"), b.alias("b")).dropna().distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links, before = links.where("a != b"), None
    while True:
        large = _star(_links(links, ("a", "b"), ("b", "a"))).where("b > a")
        large = _links(large, ("b", "low")).where("a != b").distinct()
        links = _links(_star(large), ("a", "low"), ("b", "low")).where("a != b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.groupBy("a").agg(F.min("b").alias("low"))
    return nodes.join(stars, F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )
