"""Streaming jobs over the arriving post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varejo.operators import posts as P
from varejo.schemas import ARCHIVED_POST
from varejo.streaming.batches import sized_batches
from varejo.streaming.sinks import append_once, one_copy_per_batch, run_available, upsert_by_key


def read_post_stream(spark: SparkSession, path: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Archived posts as they land as files under ``path`` (Parquet or JSON), oldest first.

    The declared post schema is applied, never inferred; JSON records that do
    not fit it fail the micro-batch.  Micro-batches are cut by size unless
    ``files_per_batch`` is given.
    """
    reader = sized_batches(spark.readStream.schema(ARCHIVED_POST), files_per_batch).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(path)


def search(
    posts: DataFrame, term: str, lang: str, table: str, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Append each newly arriving matching post, once per id, to ``table``.

    The matching ids seen so far are the query's checkpointed state.
    """
    hits = one_copy_per_batch(P.search(posts, term, lang).select("id", "created_at", "text")).dropDuplicates(["id"])
    writer = hits.writeStream.option("checkpointLocation", checkpoint)
    return run_available(append_once(writer, table), state_partitions)


def hashtag_counts(posts: DataFrame, table: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the number of distinct posts per lower-cased hashtag in ``table``.

    A post counts once per distinct hashtag, however often it is fetched.  The (post, hashtag)
    pairs seen so far and the counts are checkpointed state; each micro-batch writes the
    counts it changed, so a replay writes the same values again.
    """
    tags = posts.select("id", F.explode(P.hashtag_texts()).alias("tag")).select("id", F.lower("tag").alias("hashtag"))
    pairs = one_copy_per_batch(tags.where(F.col("hashtag") != F.lit(""))).dropDuplicates()
    counts = pairs.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _id: upsert_by_key(batch, table, ["hashtag"]))
    return run_available(writer, state_partitions)
