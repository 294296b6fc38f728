"""Corrected workbooks: replace their facts and bring the four summaries up to date.

The summaries change by the difference between the corrected workbooks' new and old rows, so
no other sale is added up again.  A total alone cannot tell an empty group from one that sums
to zero, or from one whose quantities are all NULL; the summary tables therefore also count the
rows (``sale_rows``) and the quantities (``unit_rows``) of every group.

A correction has a name.  Its difference is stored under that name before any table changes,
and every summary records the corrections in its current version.  Repeating a correction
that stopped anywhere finishes it, and repeating a finished one changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.jobs import ingest, store
from varejo.operators.consolidate import SUMMARY_KEYS, all_summary_counts, split_summary

COUNTS = ("sale_rows", "unit_rows")
_DIFFERENCE = "difference"


def store_counted_summaries(sales: DataFrame, summary_tables: Mapping[str, str]) -> None:
    """Store all four summaries of the sales with their counts, replacing earlier ones."""
    stacked = all_summary_counts(sales.withColumn("sign", F.lit(1))).checkpoint()
    for name, table in summary_tables.items():
        store.replace(_total(split_summary(stacked, name, *COUNTS), name), table)


def _total(groups: DataFrame, name: str) -> DataFrame:
    """Groups added up by key; those without rows are gone, those without quantities have a NULL total."""
    sums = groups.groupBy(*SUMMARY_KEYS[name]).agg(*[F.sum(c).alias(c) for c in ("QTD_VENDA", *COUNTS)])
    total = F.when(F.col("unit_rows") > 0, F.coalesce("QTD_VENDA", F.lit(0))).alias("QTD_VENDA")
    return sums.where("sale_rows > 0").select(*SUMMARY_KEYS[name], total, *COUNTS)


def _recorded(spark: SparkSession, log_table: str, correction: str, step: str, version: Column) -> bool:
    if not store.exists(spark, log_table):
        return False
    rows = spark.table(log_table).where((F.col("correction") == correction) & (F.col("step") == step))
    return not rows.where(F.col("version").eqNullSafe(version)).isEmpty()


def _record(spark: SparkSession, log_table: str, correction: str, step: str, version: str | None) -> None:
    row = spark.createDataFrame([(correction, step, version)], "correction string, step string, version string")
    store.append(row.withColumn("recorded_at", F.current_timestamp()), log_table)


def correct_sales(
    correction: str,
    paths: DataFrame,
    rows: DataFrame,
    fact_table: str,
    ledger_table: str,
    summary_tables: Mapping[str, str],
    difference_table: str,
    log_table: str,
) -> None:
    """Replace the facts of the workbooks ``paths`` by ``rows`` and update the summaries.

    ``correction`` names the delivery; a stopped one must be finished before the next begins.
    The summaries are those of :func:`store_counted_summaries`.
    """
    spark = paths.sparkSession
    if not _recorded(spark, log_table, correction, _DIFFERENCE, F.lit(None)):
        batches = ingest.delivered_batches(paths, ledger_table).checkpoint()
        old = ingest.rows_of_batches(fact_table, batches).join(batches.select("source_file"), "source_file", "left_semi")
        new = rows.join(batches.select("source_file"), "source_file", "left_semi")
        signed = old.select(*rows.columns, F.lit(-1).alias("sign")).unionByName(new.withColumn("sign", F.lit(1)))
        difference = all_summary_counts(signed).withColumn("correction", F.lit(correction))
        store.replace_partition(difference, difference_table, "correction", correction)
        _record(spark, log_table, correction, _DIFFERENCE, None)
    ingest.replace_workbooks(paths, rows, fact_table, ledger_table)

    difference = spark.table(difference_table).where(F.col("correction") == correction)
    for name, table in summary_tables.items():
        if _applied(spark, log_table, correction, name, table):
            continue
        changed = spark.table(table).unionByName(split_summary(difference, name, *COUNTS))
        store.replace(_total(changed, name), table, partial(_record, spark, log_table, correction, name))


def _applied(spark: SparkSession, log_table: str, correction: str, name: str, table: str) -> bool:
    """Whether the summary's current version, or one before it, contains the correction.

    A version is recorded before readers see it, so the record of a run that stopped in between
    names a version that never became current.  Later corrections start only once this one is
    finished, so a later record of the same summary means that it was.
    """
    rows = spark.table(log_table).where(F.col("step") == name)
    own = rows.where(F.col("correction") == correction).agg(F.max("recorded_at")).first()[0]
    if own is None:
        return False
    later = rows.where((F.col("correction") != correction) & (F.col("recorded_at") > F.lit(own)))
    return not later.isEmpty() or _recorded(spark, log_table, correction, name, F.lit(store.location(spark, table)))
