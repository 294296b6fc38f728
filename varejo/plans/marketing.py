"""Reports on what posts tell about sales and trends, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varejo.operators import marketing
from varejo.operators import posts as P
from varejo.plans.posts import DEFAULT_LANG, DEFAULT_SEPARATOR, DEFAULT_SUFFIX
from varejo.sources import tables


def _terms(spark: SparkSession, tables_dir: str, suffix: str, separator: str) -> DataFrame:
    return P.terms_for(marketing.line_names(tables.sales(spark, tables_dir)), "LINHA", suffix, separator)


def line_units_around_posts(
    spark: SparkSession, tables_dir: str, suffix: str = DEFAULT_SUFFIX, separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG, days: int = 7,
) -> DataFrame:
    """A line's units in the week before and the week after each post about it."""
    matches = P.search_many(tables.posts(spark, tables_dir), _terms(spark, tables_dir, suffix, separator), lang)
    return marketing.units_around_posts(tables.sales(spark, tables_dir), matches.select("LINHA", "id", "created_at"), days)


def misspelled_line_posts(
    spark: SparkSession, tables_dir: str, suffix: str = DEFAULT_SUFFIX, separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG, errors: int = 2,
) -> DataFrame:
    """Posts about a line that the exact search misses because its term is misspelled or written together."""
    return marketing.misspelled_posts(tables.posts(spark, tables_dir), _terms(spark, tables_dir, suffix, separator), lang, errors)


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sudden rises in the use of hashtags."""
    return marketing.hashtag_bursts(tables.posts(spark, tables_dir))
