"""Brand identity resolution: link brand ids and name variants that occur together.

Nodes are brand ids and collated brand names (equal after canonical
normalisation, ignoring case, accents and trailing spaces).  A sale row holding
both an id and a name links them.  Identities are the connected components of
that graph, found in a number of rounds that grows with the logarithm of its longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.text import name_key
from varejo.operators.components import connected_components


def name_representatives(sales: DataFrame, column: str = "MARCA") -> DataFrame:
    """Each distinct raw name with ``rep``, the smallest raw name of its collated group."""
    raw = sales.where(F.col(column).isNotNull()).select(column).distinct()
    reps = raw.groupBy(name_key(column).alias("_key")).agg(F.min(column).alias("rep"))
    return raw.join(reps, name_key(raw[column]) == reps["_key"]).select(raw[column], "rep")


def resolve(sales: DataFrame, id_column: str = "ID_MARCA", column: str = "MARCA") -> DataFrame:
    """One row per distinct raw name: ``brand_key``, the smallest id of its component.

    ``brand_key`` is NULL when the name's component holds no id.  The result does
    not depend on row order.
    """
    pairs = sales.where(F.col(column).isNotNull()).select(F.col(id_column).alias("id"), column).distinct().checkpoint()
    names = name_representatives(pairs, column).checkpoint()
    edges = pairs.where(F.col("id").isNotNull()).join(names, column)
    # Ids and names are nodes of one type; the field that does not apply is NULL.
    id_node = F.struct(F.col("id"), F.lit(None).cast("string").alias("name"))
    name_node = F.struct(F.lit(None).cast(edges.schema["id"].dataType).alias("id"), F.col("rep").alias("name"))
    parts = connected_components(edges.select(id_node.alias("a"), name_node.alias("b"))).checkpoint()
    keys = parts.groupBy("component").agg(F.min("node.id").alias("brand_key"))
    label = parts.where(F.col("node.name").isNotNull()).join(keys, "component").select(
        F.col("node.name").alias("rep"), "brand_key"
    )
    return names.join(label, "rep", "left").select(column, "brand_key")
