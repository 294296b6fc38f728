"""Missing ids and official names of brands and product lines, taken from the sales themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.operators.joins import small_side

NAMED = {"ID_MARCA": "MARCA", "ID_LINHA": "LINHA"}


def _most_frequent(counts: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The value seen most often with each key; ties go to the smallest."""
    totals = counts.dropna(subset=[key, value]).groupBy(key, value).agg(F.sum("n").alias("n"))
    return totals.groupBy(key).agg(F.min(F.struct(-F.col("n"), F.col(value).alias("value"))).getField("value").alias(name))


def _official(counts: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``id, name, new_id, new_name`` for every pair that occurs and changes."""
    ids = _most_frequent(counts, name_col, id_col, "found_id")
    names = _most_frequent(counts, id_col, name_col, "found_name").withColumnRenamed(id_col, "new_id")
    pairs = counts.select(id_col, name_col).distinct().join(ids, name_col, "left")
    pairs = pairs.withColumn("new_id", F.coalesce(id_col, "found_id")).join(names, "new_id", "left")
    new_name = F.coalesce("found_name", name_col)
    changed = ~(F.col(id_col).eqNullSafe(F.col("new_id")) & F.col(name_col).eqNullSafe(new_name))
    return pairs.where(changed).select(F.col(id_col).alias("id"), F.col(name_col).alias("name"), "new_id", new_name.alias("new_name"))


def with_official_names(sales: DataFrame) -> DataFrame:
    """The sales with missing ids filled in and one name per id, for brands and for lines.

    A row without an id takes the one seen most often with exactly its name.  Then its name
    becomes the one seen most often with its id.  Where none is known, the row keeps its own
    value, NULL included.  All frequencies are of the sales as given.

    One aggregate counts the distinct pairs of id and name; the corrections derived from it are
    a small table, so the fact rows are joined without being shuffled.
    """
    counts = sales.groupBy(*NAMED, *NAMED.values()).agg(F.count("*").alias("n")).checkpoint()
    columns: dict[str, Column] = {}
    repaired = sales
    for id_col, name_col in NAMED.items():
        fix = small_side(_official(counts, id_col, name_col)).select(
            *[F.col(c).alias(f"_{id_col}_{c}") for c in ("id", "name", "new_id", "new_name")], F.lit(True).alias(f"_{id_col}_fix")
        )
        same = F.col(id_col).eqNullSafe(F.col(f"_{id_col}_id")) & F.col(name_col).eqNullSafe(F.col(f"_{id_col}_name"))
        repaired = repaired.join(fix, same, "left")
        for column, new in ((id_col, "new_id"), (name_col, "new_name")):
            columns[column] = F.when(F.col(f"_{id_col}_fix"), F.col(f"_{id_col}_{new}")).otherwise(F.col(column))
    return repaired.select(*[columns.get(c, F.col(c)).alias(c) for c in sales.columns])
