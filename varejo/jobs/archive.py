"""Archives: posts in a typed table, and the raw rows of landed workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.jobs import store
from varejo.schemas import POST, WORKBOOK_ROW


def _fields(schema: T.StructType, prefix: str = "") -> set[str]:
    """Dotted names of all fields, those inside lists included."""
    names = set()
    for field in schema:
        kind, name = field.dataType, f"{prefix}{field.name}"
        names.add(name)
        while isinstance(kind, T.ArrayType):
            kind = kind.elementType
        if isinstance(kind, T.StructType):
            names |= _fields(kind, f"{name}.")
    return names


def _refuse_missing_fields(posts: DataFrame) -> None:
    """Fail when a file lacks a declared field, which would be read as NULL.

    A missing field is NULL in the whole file, so only files with such a field are opened
    again to see whether they have it.
    """
    declared = sorted(_fields(POST))
    filled = [F.count(F.col(name)).alias(name.replace(".", "_")) for name in declared if "hashtags." not in name]
    hashtags = F.count(F.when(F.size("entities.hashtags") > 0, F.lit(1))).alias("any_hashtag")
    counts = posts.groupBy(F.col("_metadata.file_path").alias("file")).agg(*filled, hashtags)
    suspects = counts.where(F.least(*[F.col(c) for c in counts.columns if c != "file"]) == 0).select("file")
    for row in suspects.toLocalIterator():
        missing = set(declared) - _fields(posts.sparkSession.read.parquet(row["file"]).schema)
        if missing:
            raise ValueError(f"{row['file']} lacks the fields {sorted(missing)}")


def load_post_archive(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read the archive with the declared nested post schema and store it as a table.

    A Parquet file that lacks a declared field, or has it with another type, fails the
    load with an error that names the file.  JSON lines leave out empty fields, so there
    only values of another type fail.  Nesting, NULL entities and empty hashtag lists are
    kept as they are.
    """
    reader = spark.read.schema(POST).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    posts = reader.load(path)
    if fmt == "parquet":
        _refuse_missing_fields(posts)
    store.replace(posts, table)
    return spark.table(table)


def archive_workbook_rows(files: DataFrame, rows: DataFrame, location: str) -> DataFrame:
    """Add the unchanged cell text of new workbooks to the archive at ``location``.

    The archive keeps the rows of every sheet in folders by year and month of delivery
    (UTC), so facts can be rebuilt without the landing folders.  Workbooks that it already
    holds are not added again.  Rows of an unlisted workbook have no delivery time.
    """
    spark = rows.sparkSession
    at = F.to_utc_timestamp("modified_at", F.current_timezone())
    listed = files.select("path", "modified_at", "sheets", F.year(at).alias("ANO"), F.month(at).alias("MES"))
    place = F.nullif(F.array_position("sheets", F.col("sheet")), F.lit(0)).cast("int")
    raw = rows.join(listed, "path", "left").select(
        *WORKBOOK_ROW.names, "modified_at", "ANO", "MES", place.alias("sheet_position")
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in raw.schema])
    spark.createDataFrame([], schema).write.partitionBy("ANO", "MES").mode("append").parquet(location)
    held = spark.read.schema(schema).parquet(location).select("path").distinct()
    raw.join(held, "path", "left_anti").write.partitionBy("ANO", "MES").mode("append").parquet(location)
    return spark.read.schema(schema).parquet(location).select(*schema.names)
