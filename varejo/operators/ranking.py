"""Best sellers and rankings over a unit summary.

All inputs here are summaries (one row per name and month), so a window over a
month holds at most one row per distinct name of that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.functions.calendar import month_index, month_of, year_of


def _best_first(key: str):
    # Largest total first, NULL totals last; ties by the smallest name in code point
    # order, a NULL name after every real one.
    return [F.col("QTD_VENDA").desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_of_month(summary: DataFrame, year: int, month: int, key: str = "LINHA") -> DataFrame:
    """The summary row of one month with the largest total (a top-1, planned as top-k).

    Empty when the month has no row or the winning row's name is NULL.  The rows
    are taken as stored: if the summary holds several appended snapshots, the
    single largest row wins and snapshots are never added together.
    """
    month_rows = summary.where((F.col("ANO") == year) & (F.col("MES") == month))
    best = month_rows.orderBy(*_best_first(key)).limit(1)
    return best.where(F.col(key).isNotNull())


def top_per_month(summary: DataFrame, key: str) -> DataFrame:
    """The best row of every month with a non-NULL year and month.

    Months whose winner has a NULL name give no row.
    """
    w = Window.partitionBy("ANO", "MES").orderBy(*_best_first(key))
    dated = summary.where(F.col("ANO").isNotNull() & F.col("MES").isNotNull())
    best = dated.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1)
    return best.where(F.col(key).isNotNull()).select("ANO", "MES", key, "QTD_VENDA")


def rank_within(summary: DataFrame, group: list[str], column: str = "position") -> DataFrame:
    """Competition rank (1, 1, 3) by total within each group; NULL totals share the last place."""
    w = Window.partitionBy(*group).orderBy(F.col("QTD_VENDA").desc_nulls_last())
    return summary.withColumn(column, F.rank().over(w).cast("int"))


def month_over_month(summary: DataFrame, key: str = "LINHA") -> DataFrame:
    """Each (name, month) total beside the same name's total of the previous calendar month.

    ``previous`` is NULL when that calendar month has no row (it is not simply the
    previous row); ``change`` is the difference, NULL when either side is NULL.
    """
    rows = summary.where(F.col(key).isNotNull() & F.col("ANO").isNotNull() & F.col("MES").isNotNull())
    rows = rows.withColumn("_idx", month_index())
    w = Window.partitionBy(key).orderBy("_idx")
    prev_idx = F.lag("_idx").over(w)
    previous = F.when(prev_idx == F.col("_idx") - 1, F.lag("QTD_VENDA").over(w))
    return (
        rows.withColumn("previous", previous)
        .withColumn("change", F.col("QTD_VENDA") - F.col("previous"))
        .select(key, "ANO", "MES", "QTD_VENDA", "previous", "change")
    )


def share_of_group(summary: DataFrame, group: list[str], key: str) -> DataFrame:
    """Each row's total beside its group's total (``month_total``) and its ``share``.

    Rows with a NULL key or group column are left out; the share is NULL when the
    group's total is NULL or zero.
    """
    rows = summary.where(F.col(key).isNotNull())
    for g in group:
        rows = rows.where(F.col(g).isNotNull())
    total = F.sum("QTD_VENDA").over(Window.partitionBy(*group))
    return rows.select(
        key,
        *group,
        "QTD_VENDA",
        total.alias("month_total"),
        F.when(total != 0, F.col("QTD_VENDA") / total).alias("share"),
    )


def top_k_per_month(summary: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` best rows of every month with a non-NULL year and month, numbered from 1.

    Same order as :func:`top_per_month` (largest total first, NULL totals last,
    ties by the smaller name, NULL names after real ones).  ``position <= k`` is
    planned with a partial per-partition group limit before the shuffle.
    """
    w = Window.partitionBy("ANO", "MES").orderBy(*_best_first(key))
    dated = summary.where(F.col("ANO").isNotNull() & F.col("MES").isNotNull())
    ranked = dated.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("ANO", "MES", "position", key, "QTD_VENDA")


def _beats(total, name, other_total, other_name):
    """Whether a summary row ranks before another, in the order of :func:`_best_first`."""
    larger = (total > other_total) | (total.isNotNull() & other_total.isNull())
    first = (name < other_name) | (name.isNotNull() & other_name.isNull())
    return F.coalesce(larger, F.lit(False)) | (total.eqNullSafe(other_total) & F.coalesce(first, F.lit(False)))


def deciding_rows(sales: DataFrame) -> DataFrame:
    """How many single sale rows decide each month's best-selling line, and the largest of them.

    A row decides when the month would have another winner, or none, without it.  Equal
    quantities of a line and month are tried once and counted as often as they occur, and
    a month's other lines matter only through the best of them.
    """
    keys = ["ANO", "MES", "LINHA"]
    dated = sales.where(F.col("DATA_VENDA").isNotNull())
    month = [year_of("DATA_VENDA").alias("ANO"), month_of("DATA_VENDA").alias("MES")]
    amounts = dated.groupBy(*month, "LINHA", F.col("QTD_VENDA").alias("amount")).agg(F.count(F.lit(1)).alias("n"))
    line = Window.partitionBy(*keys)
    amounts = amounts.select(
        *keys, "amount", "n",
        F.sum(F.col("amount") * F.col("n")).over(line).alias("QTD_VENDA"),
        F.sum("n").over(line).alias("rows"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("n"))).over(line).alias("filled"),
    ).checkpoint()

    order = Window.partitionBy("ANO", "MES").orderBy(*_best_first("LINHA"))
    best = amounts.select(*keys, "QTD_VENDA").distinct().select(
        "ANO", "MES", F.col("LINHA").alias("top"), F.col("QTD_VENDA").alias("top_total"),
        F.row_number().over(order).alias("position"),
        F.lead(F.struct("LINHA", "QTD_VENDA")).over(order).alias("next"),
    ).where((F.col("position") == 1) & F.col("top").isNotNull())

    left = F.when(F.col("amount").isNull(), F.col("QTD_VENDA")).when(
        F.col("filled") > 1, F.col("QTD_VENDA") - F.col("amount")
    )
    gone = F.col("rows") == 1
    overtaken = F.col("next").isNotNull() & _beats(F.col("next.QTD_VENDA"), F.col("next.LINHA"), left, F.col("LINHA"))
    overtakes = ~gone & _beats(left, F.col("LINHA"), F.col("top_total"), F.col("top"))
    decides = F.when(F.col("LINHA").eqNullSafe(F.col("top")), gone | overtaken).otherwise(overtakes)
    return amounts.join(best, ["ANO", "MES"]).groupBy("ANO", "MES", F.col("top").alias("LINHA")).agg(
        F.sum(F.when(decides, F.col("n")).otherwise(0)).alias("deciding_rows"),
        F.max(F.when(decides, F.col("amount"))).alias("largest"),
    )
