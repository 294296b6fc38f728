"""Sales per store: missing deliveries and growth over comparable stores.

A sale row belongs to the store listed for its workbook.  Sales are first reduced to one row
per workbook and month, so only those rows, not the facts, are joined with the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.functions.calendar import month_bounds, month_index, month_of, month_start, ntz, year_of
from varejo.operators.consolidate import units_by


def missing_months(sales: DataFrame, stores: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Unbroken runs of months without a sale row of a store: ``ID_LOJA, first_month, last_month, months``.

    ``first`` and ``last`` are the (year, month) ends of the period.  A store without any sale
    in it has one run as long as the period.  Runs are the gaps between a store's present
    months, with a month on either side of the period counting as present.
    """
    start, end = month_bounds(*first)[0], month_bounds(*last)[1]
    within = sales.where((F.col("DATA_VENDA") >= ntz(start)) & (F.col("DATA_VENDA") < ntz(end)))
    months = within.select("source_file", month_index(year_of(), month_of()).alias("at")).distinct()
    listed = stores.where("ID_LOJA IS NOT NULL").select("source_file", "ID_LOJA")
    before, after = first[0] * 12 + first[1] - 2, last[0] * 12 + last[1]
    ends = listed.select("ID_LOJA").distinct().select("ID_LOJA", F.explode(F.array(F.lit(before), F.lit(after))).alias("at"))
    present = months.join(listed, "source_file").select("ID_LOJA", "at").distinct().unionByName(ends)
    following = F.lead("at").over(Window.partitionBy("ID_LOJA").orderBy("at"))
    gaps = present.withColumn("next", following).where("next > at + 1")
    return gaps.select(
        "ID_LOJA", month_start(F.col("at") + 1).alias("first_month"), month_start(F.col("next") - 1).alias("last_month"),
        (F.col("next") - F.col("at") - 1).alias("months"),
    )


def same_store_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Units per month beside the same month a year earlier, over stores with sale rows in both.

    Stores that open, close or miss a delivery so don't distort ``growth``, which is NULL
    without units in both months or with none to compare with.
    """
    listed = stores.where("ID_LOJA IS NOT NULL").select("source_file", "ID_LOJA")
    per_file = units_by(sales.where("DATA_VENDA IS NOT NULL"), ["source_file", "ANO", "MES"])
    per_store = per_file.join(listed, "source_file").groupBy("ID_LOJA", "ANO", "MES").agg(F.sum("QTD_VENDA").alias("units"))
    year_before = Window.partitionBy("ID_LOJA").orderBy(month_index()).rangeBetween(-12, -12)
    both = per_store.withColumn("before", F.first(F.struct("units")).over(year_before)).where("before IS NOT NULL")
    totals = both.groupBy("ANO", "MES").agg(
        F.count("*").alias("stores"), F.sum("units").alias("units"), F.sum("before.units").alias("units_year_before")
    )
    growth = F.col("units") / F.nullif(F.col("units_year_before"), F.lit(0)) - 1
    return totals.withColumn("growth", growth)
