"""Keyed merges into stored tables: posts by id and line-month totals by key.

Both merges are idempotent: replaying a batch that was already merged leaves the
table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.jobs import store
from varejo.operators import consolidate


_NO_MONTH = "none"


def merge_posts(batch: DataFrame, table: str) -> None:
    """Merge a batch of archived posts into a post table keyed by id.

    A new id is inserted; a known id is replaced when the arriving row was fetched later.  A
    row without a fetch time gives way to any that has one.  The table is partitioned by
    creation month (posts without a creation time have a partition of their own), and ids
    grow with creation time, so a batch of mostly new posts touches only recent months.  Only
    the batch's months, and those in which its ids are already stored, are read and written.
    """
    spark = batch.sparkSession
    cols = batch.columns
    month = F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(_NO_MONTH))
    keyed = batch.withColumn("created_month", month).withColumn("_stored", F.lit(False)).checkpoint()
    months = keyed.select("created_month")
    if store.exists(spark, table):
        archive = spark.table(table)
        months = months.union(archive.join(keyed.select("id"), "id", "left_semi").select("created_month"))
    # One value per calendar month, as literals: they select the partitions to read.
    touched = [row["created_month"] for row in months.distinct().collect()]
    if store.exists(spark, table):
        old = archive.where(F.col("created_month").isin(touched)).withColumn("_stored", F.lit(True))
        keyed = old.select(*keyed.columns).unionByName(keyed)
    row = F.struct(*[c for c in cols if c != "id"], "created_month")
    latest = keyed.groupBy("id").agg(F.max_by(row, F.struct("fetched_at", "_stored")).alias("_row"))
    store.switch_partitions(latest.select("id", "_row.*"), table, "created_month", touched)


def merge_line_month_totals(new_rows: DataFrame, table: str, before_switch: Callable[[str], None] | None = None) -> DataFrame:
    """Add the line-month totals of newly loaded sale rows to the stored summary.

    Stored totals grow by the new rows' sums and new keys are inserted; a total
    stays NULL only while all its quantities are NULL.  Keys match NULL to NULL.
    The merged table replaces the stored one atomically.
    """
    spark = new_rows.sparkSession
    delta = consolidate.units_by_line_month(new_rows, sort=False)
    keys = ["LINHA", "ANO", "MES"]
    if store.exists(spark, table):
        old = spark.table(table).alias("o")
        d = delta.alias("d")
        cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
        joined = old.join(d, cond, "full_outer")
        a, b = F.col("o.QTD_VENDA"), F.col("d.QTD_VENDA")
        total = F.when(a.isNull() & b.isNull(), F.lit(None).cast("bigint")).otherwise(
            F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        )
        # Keys match NULL-safely, so on every joined row the stored and the new key
        # agree wherever both exist; coalescing picks whichever side is present.
        merged = joined.select(
            *[F.coalesce(F.col(f"o.{k}"), F.col(f"d.{k}")).alias(k) for k in keys], total.alias("QTD_VENDA")
        )
    else:
        merged = delta
    merged = merged.checkpoint()
    store.replace(merged, table, before_switch)
    return merged


def rows_loaded_since_last_run(sales: DataFrame, state_table: str, until: str, table: str | None = None) -> DataFrame:
    """Fact rows loaded after the previous run's bound and before ``until``.

    With ``table``, the bound is the one its current version was built with.  Both bounds are literals, so the load-time range reaches the Parquet scan.
    """
    spark = sales.sparkSession
    new_rows = sales.where(F.col("loaded_at") < F.lit(until).cast("timestamp"))
    if store.exists(spark, state_table):
        # One value: the bound of the previous run.
        state = spark.table(state_table)
        if table is not None:
            state = state.where(F.col("version") == F.lit(store.location(spark, table)))
        last = state.agg(F.max("loaded_until")).first()[0]
        if last is not None:
            new_rows = new_rows.where(F.col("loaded_at") >= F.lit(last))
    return new_rows


def refresh_line_month_incremental(sales: DataFrame, table: str, state_table: str, until: str) -> DataFrame:
    """Merge the rows loaded since the last run, up to ``until`` (exclusive), into the summary.

    The state table records the upper bound of every version of the summary before readers
    see it.  A run reads only rows with ``loaded_at`` in [bound of the current version,
    ``until``), so a run that stopped anywhere can be repeated.  ``until`` is an instant
    such as ``2020-01-01 00:00:00+00:00``.
    """
    spark = sales.sparkSession

    def record(version: str) -> None:
        bound = F.lit(until).cast("timestamp").alias("loaded_until")
        store.append(spark.range(1).select(bound, F.current_timestamp().alias("run_at"), F.lit(version).alias("version")), state_table)

    return merge_line_month_totals(rows_loaded_since_last_run(sales, state_table, until, table), table, record)
