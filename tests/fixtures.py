"""Small hand-written inputs, built in the test session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from varejo import schemas

# Month boundaries, another year's December, a repeated row, a return and NULLs.
GOLDEN_SALES = [
    (1, "ALFA", 1, "PERFUMARIA", "2018-12-15 00:00:00", 40),
    (1, "ALFA", 1, "PERFUMARIA", "2019-11-30 23:59:59", 7),
    (1, "ALFA", 1, "PERFUMARIA", "2019-12-01 00:00:00", 10),
    (1, "ALFA", 2, "CABELOS", "2019-12-05 00:00:00", 6),
    (1, "ALFA", 2, "CABELOS", "2019-12-05 00:00:00", 6),
    (2, "BETA", 2, "CABELOS", "2019-12-31 23:59:59", 5),
    (2, "BETA", 1, "PERFUMARIA", "2019-12-10 00:00:00", -2),
    (2, "BETA", 3, "SOLAR", "2019-12-20 00:00:00", None),
    (None, None, 1, "PERFUMARIA", None, 4),
]


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def sales(spark: SparkSession, rows=GOLDEN_SALES) -> DataFrame:
    """Fact rows with the loading columns filled in."""
    loaded = dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    full = [(a, b, c, d, ts(e), f, "/bases/test.xlsx", loaded) for a, b, c, d, e, f in rows]
    return spark.createDataFrame(full, schemas.FACT)


def post(pid, created, lang, text, name, location, verified, hashtags, source="web"):
    entities = None if hashtags is None else {"hashtags": [{"text": h} for h in hashtags]}
    return (
        pid,
        ts(created),
        lang,
        text,
        source,
        {"name": name, "location": location, "verified": verified},
        entities,
        dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc),
    )


# Posts about a hair-care line: made up for the test.
GOLDEN_POSTS = [
    post(5, "2020-01-05 10:00:00", "pt", "Amei #CabelosLoja…", "u5", "Recife", True, ["CabelosLoja"]),
    post(4, "2020-01-04 10:00:00", "pt", "cabelosloja chegou", "u4", None, False, [], "app"),
    post(3, "2020-01-03 10:00:00", "en", "CABELOSLoja is great", "u3", "Leeds", False, []),
    post(2, "2020-01-02 10:00:00", "pt", "loja de cabelos", "u2", "Natal", False, []),
    post(1, "2020-01-01 10:00:00", "pt", "meuscabelosloja", "u1", "", False, None, "app"),
]


def posts(spark: SparkSession, rows=GOLDEN_POSTS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.ARCHIVED_POST)


def post_texts(spark: SparkSession, rows=((5, "Amei #CabelosLoja demais"),)) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.POST_TEXT)
