"""Erasure of authors who withdraw their personal data from the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.jobs import store
from varejo.operators.joins import small_side


def without_erased(posts: DataFrame, erased_table: str) -> DataFrame:
    """Arriving posts less those of erased authors; apply it before storing a delivery."""
    spark = posts.sparkSession
    if not store.exists(spark, erased_table):
        return posts
    erased = small_side(spark.table(erased_table))
    return posts.join(erased, F.col("user.name") == F.col("user_name"), "left_anti")


def erase_authors(names: DataFrame, posts_table: str, texts_table: str, collected_table: str, erased_table: str) -> None:
    """Remove the authors in ``names.user_name`` from the archive, the full texts and the collected posts.

    Names compare exactly.  They are remembered in ``erased_table``, by which
    :func:`without_erased` refuses posts that arrive later.  The archive, which tells whose a full
    text is, is rewritten last, so a stopped erasure is finished by calling it again.  Replaced
    table versions stay on disk under ``<table>__versions`` until the tables' owner deletes them.
    """
    spark = names.sparkSession
    new = names.select("user_name").dropna().distinct()
    if store.exists(spark, erased_table):
        new = new.join(spark.table(erased_table), "user_name", "left_anti").checkpoint()
    store.append(new, erased_table)
    erased = small_side(spark.table(erased_table))
    posts, texts, collected = (spark.table(t) for t in (posts_table, texts_table, collected_table))
    theirs = F.col("user.name") == F.col("user_name")
    ids = posts.join(erased, theirs, "left_semi").select("id").distinct()
    store.replace(texts.join(ids, "id", "left_anti").select(*texts.columns), texts_table)
    store.replace(collected.join(erased, "user_name", "left_anti").select(*collected.columns), collected_table)
    store.replace(posts.join(erased, theirs, "left_anti"), posts_table)
