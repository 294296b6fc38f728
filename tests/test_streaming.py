"""Streaming jobs: restarts on the same checkpoint, late rows and watermarks."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tests import fixtures
from tests.conftest import rows_of
from varejo.jobs.workspace import Workspace
from varejo.streaming import posts as post_streams


def forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as a stop just before the last batch's commit would."""
    commits = Path(checkpoint.removeprefix("file:")) / "commits"
    last = max(int(entry.name) for entry in commits.iterdir() if entry.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def test_post_search_stream_emits_each_id_once(spark):
    ws = Workspace(spark, "t_stream_search")
    landing = ws.path("landing")
    posts = fixtures.posts(spark)
    posts.coalesce(1).write.parquet(f"{landing}/piece-1")
    posts.where(F.col("id") == 5).coalesce(1).write.parquet(f"{landing}/piece-2")
    for _ in range(2):
        post_streams.search(
            post_streams.read_post_stream(spark, f"{landing}/*", files_per_batch=1),
            "CABELOSLoja", "pt", ws.table("matches"), ws.path("checkpoint"),
        )
    assert sorted(r.id for r in spark.table(ws.table("matches")).collect()) == [4, 5]


def test_hashtag_count_stream(spark):
    ws = Workspace(spark, "t_stream_tags")
    landing = ws.path("landing")
    posts = fixtures.posts(spark)
    posts.coalesce(1).write.parquet(f"{landing}/piece-1")
    posts.where(F.col("id") == 5).coalesce(1).write.parquet(f"{landing}/piece-2")
    for _ in range(2):
        post_streams.hashtag_counts(
            post_streams.read_post_stream(spark, f"{landing}/*", files_per_batch=1), ws.table("counts"), ws.path("checkpoint")
        )
        assert rows_of(spark.table(ws.table("counts"))) == [("cabelosloja", 1)]
        forget_last_commit(ws.path("checkpoint"))


def test_post_stream_reads_json_archives(spark):
    ws = Workspace(spark, "t_stream_json")
    landing = ws.path("landing")
    fixtures.posts(spark).coalesce(1).write.json(f"{landing}/piece-1")
    post_streams.search(
        post_streams.read_post_stream(spark, f"{landing}/*", fmt="json"),
        "CABELOSLoja", "pt", ws.table("matches"), ws.path("checkpoint"),
    )
    assert sorted(r.id for r in spark.table(ws.table("matches")).collect()) == [4, 5]
