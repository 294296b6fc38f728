"""Next-month unit forecast per product line from the monthly line totals.

The forecast month is the month after the last month of the whole sales history.
A line's forecast is the median of its monthly totals over the twelve months
before the forecast month: monthly line totals are dominated by bulk orders and
returns, and on held-out months the median level forecast beats last month's
total, the same month one year earlier, and a growth-scaled seasonal forecast.
Lines without a total in those twelve months get no forecast value (NULL).
Everything is one aggregate per line over the (small) monthly summary, so no
line's history is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.calendar import month_index

# Months of history the level is taken over.
WINDOW_MONTHS = 12


def next_month_forecast(line_month: DataFrame, key: str = "LINHA", months: int = WINDOW_MONTHS) -> DataFrame:
    """``key``, ANO, MES of the forecast month, ``forecast``, ``method``, ``history_months``.

    ``history_months`` counts the line's months with a total inside the window.
    """
    # The monthly summary is small; checkpointing it lets the forecast month (a
    # scalar over all lines) and the per-line aggregate read it without a second
    # scan of the facts.
    rows = (
        line_month.where(F.col(key).isNotNull() & F.col("ANO").isNotNull() & F.col("MES").isNotNull())
        .withColumn("_idx", month_index())
        .checkpoint()
    )
    target = rows.agg(F.max("_idx") + 1).scalar()
    lag = target - F.col("_idx")  # 1 for the last month of the history
    y = F.col("QTD_VENDA").cast("double")
    inside = (lag >= 1) & (lag <= months) & y.isNotNull()
    per_line = rows.groupBy(key).agg(
        F.median(F.when(inside, y)).alias("forecast"),
        F.count(F.when(inside, 1)).cast("int").alias("history_months"),
        F.first(target).alias("_target"),
    )
    target_col = F.col("_target")
    return per_line.select(
        key,
        F.floor(target_col / 12).cast("int").alias("ANO"),
        (target_col % 12 + 1).cast("int").alias("MES"),
        "forecast",
        F.when(F.col("forecast").isNotNull(), F.lit(f"median_{months}_months")).alias("method"),
        "history_months",
    )
