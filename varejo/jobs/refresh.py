"""Summary refresh: recompute a unit summary over all sales and store the snapshot.

The daily refresh appends a full snapshot every day (``append``); ``overwrite``
makes the refresh idempotent by replacing the stored table atomically.  The
snapshot is checkpointed once, so the rows written and the rows returned are the
same rows and the fact table is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.jobs import store
from varejo.operators import consolidate


def refresh_summary(sales: DataFrame, name: str, table: str, mode: str = "append") -> DataFrame:
    """Recompute one summary (year_month, brand_line, brand_month or line_month) and store it.

    Returns the stored snapshot in the summary's order.  The table itself is
    written unsorted: a Parquet table keeps no row order for its readers.
    """
    snapshot = consolidate.summary(sales, name, sort=False).checkpoint()
    store.write(snapshot, table, mode)
    return consolidate.ordered(snapshot, name)


def refresh_all(sales: DataFrame, tables: Mapping[str, str], mode: str = "append") -> DataFrame:
    """All four summaries from one scan of the facts, each written to its own table.

    Returns the four snapshots stacked, with a ``summary`` column naming each.
    """
    stacked = consolidate.all_summaries(sales).checkpoint()
    for name, table in tables.items():
        store.write(consolidate.split_summary(stacked, name), table, mode)
    return stacked


def refresh_dated_snapshot(sales: DataFrame, name: str, table: str, run_date: str) -> DataFrame:
    """Store one day's summary under its ``run_date``, replacing only that date.

    The table is partitioned by ``run_date``; the run's date is rewritten, also by an
    empty summary, and every other date stays untouched, so rerunning a day is
    idempotent.
    """
    snapshot = consolidate.summary(sales, name, sort=False).select(
        F.lit(run_date).cast("date").alias("run_date"), "*"
    )
    store.replace_partition(snapshot, table, "run_date", run_date)
    return snapshot
