"""Files of shared folders, opened by Python tasks through Arrow's file systems."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession

_PARTS = re.compile(r"(?:([A-Za-z][\w+.-]*):)?(//[^/]*)?(/.*)", re.DOTALL)


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder's full path, written as Spark's file sources report paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString().rstrip("/")


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path, and the path inside it."""
    scheme, host, inside = _PARTS.fullmatch(path).groups()
    scheme = "s3" if scheme == "s3a" else scheme or "file"
    system, root = fs.FileSystem.from_uri(f"{scheme}:{host or '//'}/")
    return system, root.rstrip("/") + inside
