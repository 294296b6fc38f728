"""The daily run: ingest new workbooks, refresh the four summaries, then collect
posts for the fresh top line.

A run loads the workbooks that no earlier run planned.  Its list of workbooks is stored
before any row is written, and its fact rows are one partition of the fact table, so a
repeated load replaces the partition.  A run that stopped before its load was recorded is
finished by the next one.  The collection reads the line-month snapshot just computed,
never an older stored one, so it cannot run ahead of the refresh.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo import schemas
from varejo.jobs import store
from varejo.jobs.workspace import Workspace
from varejo.operators import consolidate
from varejo.operators import posts as P
from varejo.operators import ranking
from varejo.operators import workbooks as W

R = TypeVar("R")

LOADED_TABLE = "loaded_workbooks"
QUARANTINE_TABLE = "sales_quarantine"
RUN_LOG = "daily_run_log"
HISTORY_TABLE = "daily_run_history"


def with_retry(step: Callable[[], R], retries: int = 1) -> R:
    """Run ``step``; on failure run it again, up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
    raise AssertionError("unreachable")


def start_facts(sales: DataFrame, ws: Workspace) -> None:
    """Store the sales known before the first daily run; does nothing once they are stored."""
    table = ws.table(schemas.SALES_TABLE)
    if not store.exists(ws.spark, table):
        store.replace_partitions(sales.withColumn("load_batch", F.lit("initial")), table, "load_batch")


def _plan_load(files: DataFrame, ws: Workspace, batch: str, before: dt.datetime | None) -> None:
    """Store the paths of the readable workbooks that no other batch holds."""
    new = W.readable_workbooks(files)
    if before is not None:
        new = new.where(F.col("modified_at") < F.lit(before))
    if store.exists(ws.spark, ws.table(LOADED_TABLE)):
        others = ws.spark.table(ws.table(LOADED_TABLE)).where(F.col("load_batch") != batch)
        new = new.join(others.select("path"), "path", "left_anti")
    # The anti-join reads the table that is written to: fix its rows first.
    planned = new.select("path", F.lit(batch).alias("load_batch")).checkpoint()
    store.replace_partitions(planned, ws.table(LOADED_TABLE), "load_batch")


def _load(files: DataFrame, rows: DataFrame, ws: Workspace, batch: str, loaded_at: dt.datetime) -> None:
    """Write the fact and quarantine rows of a planned batch, replacing those of an earlier try."""
    planned = ws.spark.table(ws.table(LOADED_TABLE)).where(F.col("load_batch") == batch).select("path")
    files, rows = files.join(planned, "path", "left_semi"), rows.join(planned, "path", "left_semi")
    bad = W.bad_rows(files, rows).withColumn("load_batch", F.lit(batch))
    store.replace_partitions(bad, ws.table(QUARANTINE_TABLE), "load_batch")
    good = W.good_rows(files, rows).withColumn("loaded_at", F.lit(loaded_at))
    good = good.select(*schemas.FACT.names, F.lit(batch).alias("load_batch"))
    store.replace_partitions(good, ws.table(schemas.SALES_TABLE), "load_batch")


def run_daily(
    ws: Workspace,
    files: DataFrame,
    rows: DataFrame,
    posts: DataFrame,
    texts: DataFrame,
    run_id: str | None = None,
    run_at: dt.datetime | None = None,
    year: int = 2019,
    month: int = 12,
    suffix: str = "Loja",
    separator: str = "",
    lang: str = "pt",
    limit: int = 50,
    mode: str = "append",
    retries: int = 1,
) -> DataFrame:
    """Ingest, refresh and collect; returns the collected posts of this run.

    All tables are in the workspace's database.  A run with a ``run_at`` loads only
    workbooks modified before it.  Every write is a step recorded in the run log under
    ``run_id`` once it has committed: a run started again with the same ``run_id`` skips
    the steps already recorded.  Summaries and collected posts are stored with their
    ``run_id``, so a step that stopped between its write and its record adds only the rows that
    are not stored yet.  One row per run goes to the history table.
    """
    spark = ws.spark
    run_id = run_id or uuid.uuid4().hex
    now = run_at or dt.datetime.now(dt.timezone.utc)
    log, fact = ws.table(RUN_LOG), ws.table(schemas.SALES_TABLE)

    def recorded(name: str, run: str) -> bool:
        if not store.exists(spark, log):
            return False
        return not spark.table(log).where((F.col("run_id") == run) & (F.col("step") == name)).isEmpty()

    def step(name: str, work: Callable[[], None], run: str = run_id) -> None:
        if recorded(name, run):
            return
        with_retry(work, retries)
        record = spark.createDataFrame([(run, name)], "run_id string, step string")
        store.append(record.withColumn("finished_at", F.current_timestamp()), log)

    def keep(rows: DataFrame, table: str) -> None:
        rows = rows.withColumn("run_id", F.lit(run_id))
        if mode == "append" and store.exists(spark, table):
            kept = spark.table(table).where(F.col("run_id") == run_id)
            rows = rows.exceptAll(kept.select(*rows.columns)).checkpoint()  # reads the table that is written to
        store.write(rows, table, mode)

    step("plan", lambda: _plan_load(files, ws, run_id, run_at))
    loads = spark.table(log).where("step in ('plan', 'load')").groupBy("run_id").agg(F.collect_set("step").alias("steps"))
    for open_run in loads.where(F.size("steps") == 1).collect():  # this run, and earlier ones that stopped
        batch = open_run["run_id"]
        step("load", lambda: _load(files, rows, ws, batch, now), batch)

    stacked = with_retry(lambda: consolidate.all_summaries(spark.table(fact)).checkpoint(), retries)
    for name, table in schemas.SUMMARY_TABLES.items():
        snapshot = consolidate.split_summary(stacked, name)
        step(f"summary:{name}", lambda: keep(snapshot, ws.table(table)))
    top = ranking.top_of_month(consolidate.split_summary(stacked, "line_month"), year, month, "LINHA")
    collected = with_retry(
        lambda: P.collected_rows(top, posts, texts, suffix, separator, lang, limit).checkpoint(), retries
    )
    step("collect", lambda: keep(collected, ws.table(schemas.COLLECTED_TABLE)))

    def count(table: str, own: bool = True) -> int:
        stored = spark.table(ws.table(table))
        return (stored.where(F.col("load_batch") == run_id) if own else stored).count()

    def record_history() -> None:
        history = ws.table(HISTORY_TABLE)
        if store.exists(spark, history) and not spark.table(history).where(F.col("run_id") == run_id).isEmpty():
            return
        best = top.first()
        row = (
            now, count(LOADED_TABLE), count(schemas.SALES_TABLE), count(QUARANTINE_TABLE),
            count(schemas.SALES_TABLE, own=False), best and best["LINHA"], collected.count(),
        )
        store.append(spark.createDataFrame([row], schemas.RUN_HISTORY).withColumn("run_id", F.lit(run_id)), history)

    step("history", record_history)
    return collected


def run_history(spark: SparkSession, ws: Workspace) -> DataFrame:
    """What each finished run loaded, refreshed and collected."""
    return spark.table(ws.table(HISTORY_TABLE)).drop("run_id")
