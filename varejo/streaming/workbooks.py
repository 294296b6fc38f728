"""Streaming workbook ingest: load files as their listing entries land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varejo.jobs import store
from varejo.operators import workbooks as W
from varejo.schemas import WORKBOOK_FILE
from varejo.sources import workbooks as workbook_source
from varejo.sources.landing import stream_files
from varejo.streaming.batches import sized_batches
from varejo.streaming.sinks import run_available


def read_listing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Listing entries of landed workbook files, as Parquet files under ``path``.

    Every micro-batch of :func:`ingest` scans the row table, so by default one takes all
    entries that have landed, up to a size that only millions of workbooks reach.
    """
    return sized_batches(spark.readStream.schema(WORKBOOK_FILE), files_per_batch).parquet(path)


def ingest(
    listing: DataFrame,
    rows: DataFrame,
    fact_table: str,
    quarantine_table: str,
    rejected_table: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append the typed rows of each newly landed workbook, each file exactly once.

    A path is processed once even if it is listed again (its id is kept in
    state).  Every micro-batch writes its rows as one partition named after the
    batch id with dynamic partition overwrite, so a batch replayed after a
    restart replaces its own rows instead of adding them again.
    """
    new_files = listing.dropDuplicates(["path"])

    def load(files: DataFrame, batch_id: int) -> None:
        files = files.checkpoint()  # read three times, and each read would update the state again
        batch = f"{batch_id:012d}"
        tag = F.lit(batch).alias("load_batch")
        store.replace_partitions(W.good_rows(files, rows).select("*", tag), fact_table, "load_batch")
        store.replace_partitions(W.bad_rows(files, rows).select("*", tag), quarantine_table, "load_batch")
        store.replace_partitions(W.rejected_workbooks(files).select("*", tag), rejected_table, "load_batch")

    writer = new_files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    # The seen paths are the only state: a few dozen partitions hold millions of them.
    return run_available(writer, state_partitions=32)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    fact_table: str,
    quarantine_table: str,
    rejected_table: str,
    checkpoint: str,
    files_per_batch: int = 16,
) -> StreamingQuery:
    """Stream workbook files straight from a landing folder into the fact table.

    New files are picked up by :func:`varejo.sources.landing.stream_files`, whatever their
    names; its lists of picked files lie beside the checkpoint, in ``<checkpoint>-picked``.
    Each micro-batch of at most ``files_per_batch`` files is decoded once on the executors and
    written like :func:`ingest`: typed rows to the fact table, rows with bad cells to
    quarantine, unreadable workbooks to the rejected list, each as the batch's own partition,
    so a replayed batch replaces itself.  Returns once all files that have landed are loaded.
    """
    stream = stream_files(spark, folder, f"{checkpoint}-picked", files_per_batch)
    loaded: list[int] = []

    def load(files: DataFrame, batch_id: int) -> None:
        pinned = files.checkpoint()
        listing = workbook_source.listing_of(pinned).checkpoint()
        cells = workbook_source.cells_of(pinned).checkpoint()
        tag = F.lit(f"{batch_id:012d}").alias("load_batch")
        store.replace_partitions(W.good_rows(listing, cells).select("*", tag), fact_table, "load_batch")
        store.replace_partitions(W.bad_rows(listing, cells).select("*", tag), quarantine_table, "load_batch")
        store.replace_partitions(W.rejected_workbooks(listing).select("*", tag), rejected_table, "load_batch")
        loaded.append(batch_id)

    while True:  # a run of this source takes one micro-batch
        before = len(loaded)
        query = run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load))
        if len(loaded) == before:
            return query
