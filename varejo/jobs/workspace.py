"""Where jobs keep their tables, checkpoints and progress records.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder.  A
workspace is a fresh sub-folder with its own catalog database, so runs never
touch each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    The setting is read, never invented.  In a classic session whose context has
    no checkpoint folder yet, the context is pointed at that same folder so
    ``DataFrame.checkpoint`` writes there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # remote sessions have no local context
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A fresh folder and catalog database for one run of a job.

    ``path(name)`` gives a folder for checkpoints or progress records and
    ``table(name)`` a qualified table name in the run's database.
    """

    def __init__(self, spark: SparkSession, job: str, database: str | None = None):
        self.spark = spark
        run = uuid.uuid4().hex[:12]
        self.root = f"{shared_root(spark)}/varejo/{job}-{run}"
        self.database = database or f"varejo_{job}_{run}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/warehouse'")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"
