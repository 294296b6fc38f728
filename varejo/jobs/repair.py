"""Repairs of a fact table: workbooks loaded more than once, missing ids and differing names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.jobs import refresh, store
from varejo.operators.names import with_official_names


def split_reloads(sales: DataFrame) -> DataFrame:
    """The sales with ``reloaded``: true for rows of a later load of the same sales.

    Rows equal in all columns but ``loaded_at`` are loads of the same sales, and those of
    the earliest load stay, repeats included.  Equal rows are counted before the window,
    which so holds one row per load, and are spread out again afterwards.
    """
    loads = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.min("loaded_at").over(Window.partitionBy(*[c for c in sales.columns if c != "loaded_at"]))
    marked = loads.withColumn("reloaded", F.coalesce(F.col("loaded_at") > first, F.lit(False)))
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return marked.select(*sales.columns, "reloaded", copies.alias("_copy")).drop("_copy")


def repair_reloads(sales: DataFrame, fact_table: str, removed_table: str, summary_tables: Mapping[str, str]) -> DataFrame:
    """Store first loads and later loads apart and replace the four summaries.

    Returns the repaired fact table.  Repairing it again removes nothing.
    """
    split = split_reloads(sales).checkpoint()
    store.append(split.where("reloaded").drop("reloaded"), removed_table)
    store.replace(split.where("NOT reloaded").drop("reloaded"), fact_table)
    facts = sales.sparkSession.table(fact_table)
    refresh.refresh_all(facts, summary_tables, "overwrite")
    return facts


def repair_names(sales: DataFrame, fact_table: str, summary_tables: Mapping[str, str]) -> DataFrame:
    """Store the sales with missing ids filled in and one name per id, and replace the four summaries.

    Returns the repaired fact table.  Units per month stay the same.
    """
    store.replace(with_official_names(sales), fact_table)
    facts = sales.sparkSession.table(fact_table)
    refresh.refresh_all(facts, summary_tables, "overwrite")
    return facts
