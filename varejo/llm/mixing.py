"""Mixing of document sources to target weights, with exact word budgets.

All steps are DataFrame functions:

1. every document gets a random but repeatable key from its id;
2. the documents are range-sorted by source and key, so a large source spreads over
   many partitions, and a distributed prefix sum gives the words before each one;
3. a source's target is spent in whole epochs over the source and one partial epoch
   that is cut at the exact word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varejo.llm.common import documents, free_name, stored, word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def with_sums_before(df: DataFrame, group: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add, per entry ``name: value`` of ``sums``, the sum of ``value`` over the group's earlier rows.

    Rows are range-partitioned by group and order; each partition sums its own rows
    and adds the totals of the partitions before it.  Only one total per partition and
    group meets in a window, so no group has to fit one task.
    """
    rows = stored(
        df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in [*group, *order]])
        .withColumn("part", F.spark_partition_id()),
        "prefix-sums",
    )
    keys = [*group, "part"]
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = rows.groupBy(*keys).agg(*[F.sum(v).alias(f"t_{n}") for n, v in sums.items()])
    totals = totals.select(
        *[F.col(k).alias(f"k_{k}") for k in keys],
        *[F.coalesce(F.sum(f"t_{n}").over(before), F.lit(0)).alias(f"e_{n}") for n in sums],
    )
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in keys))
    summed = rows.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"i_{n}") for n, v in sums.items()])
    return summed.join(totals, same).select(
        *df.columns, *[(F.col(f"i_{n}") + F.col(f"e_{n}")).alias(n) for n in sums]
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target of every source: ``source, source_size, target``.

    ``sizes`` has one row per source with its ``source_size``.  Sources in code point
    order, NULL last, weigh ``weights`` in turn and share the total of all sizes.  A
    target stops at ``max_epochs`` times its source; the excess goes to the others by
    weight.  Sorted by size per weight, capped sources come first, so the words and
    weights before a source give the share that the rest would get per weight.
    """
    ranked = with_sums_before(sizes.withColumn("one", F.lit(1)), [], ["source"], {"rank": "one"})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("weight"))
    ranked = ranked.withColumn("fill", F.col("source_size") * max_epochs / F.col("weight"))
    ranked = with_sums_before(
        ranked, [], ["fill", "source"], {"size_before": "source_size", "weight_before": "weight"}
    )
    total = ranked.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    share = (F.lit(total["size"]) - max_epochs * F.col("size_before")) / (F.lit(total["weight"]) - F.col("weight_before"))
    # Of sources that tie on fill only the first has the right share, so the order is that of the sums.
    place = F.struct("fill", F.col("source").isNull(), "source")
    level = ranked.where(F.col("fill") >= share).agg(F.min_by(share, place)).first()[0] or 0.0
    target = F.least(F.col("weight") * F.lit(float(level)), F.col("source_size") * F.lit(float(max_epochs)))
    return ranked.select("source", "source_size", target.alias("target"))


def source_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17
) -> DataFrame:
    """How much of every document the mix takes: ``doc_id, size, source_size, target, taken, source, text_key``.

    Sizes and targets are words; NULL text has none.  ``taken`` counts repeats and never
    exceeds ``max_epochs`` times the size; each source's sum equals its target rounded
    down.  The one document at a source's cut is taken in part.  Reruns give the same
    mix.  An empty table gives no rows; repeated rows count as documents of their own.
    ``text_key`` is a hash of the text, which tells apart rows without an id.
    """
    size = word_count(F.col("text")).alias("size")
    sized = stored(docs.select("doc_id", "source", size, F.xxhash64("text").alias("text_key")), "mix-sizes")
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    targets = stored(source_targets(sources, weights, max_epochs), "mix-targets").withColumnRenamed("source", "of")
    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    placed = with_sums_before(keyed, ["source"], ["key", "doc_id", "text_key"], {"words_before": "size"})
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rest = F.floor("target") - epochs * F.col("source_size") - F.col("words_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.join(targets, placed["source"].eqNullSafe(targets["of"])).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "text_key"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, one row per document and epoch, with all their columns.

    ``epoch`` counts from 1 and ``epoch_words`` says how many leading words the epoch
    uses: all of them, but for the document at its source's cut.  Documents that the mix
    leaves out, and those without words, have no row.  Rows are told apart by id, source and
    text; rows equal in all three share their words evenly, less a rest below one word each.
    """
    words, size, own, of, text = (free_name(docs, n) for n in ("mix_words", "mix_size", "mix_id", "mix_source", "mix_text"))
    names = [F.col(a).alias(b) for a, b in (("doc_id", own), ("source", of), ("text_key", text))]
    taken = source_mix(docs).groupBy(*names).agg(
        F.first("size").alias(size), F.floor(F.sum("taken") / F.count("*")).cast("long").alias(words)
    ).where(F.col(words) > 0)
    epoch, used = free_name(docs, "epoch"), free_name(docs, "epoch_words")
    same = docs["doc_id"].eqNullSafe(taken[own]) & docs["source"].eqNullSafe(taken[of]) & (F.xxhash64(docs["text"]) == taken[text])
    rows = docs.join(taken, same)
    rows = rows.withColumn(epoch, F.explode(F.sequence(F.lit(1), F.ceil(F.col(words) / F.col(size)).cast("int"))))
    left = F.col(words) - (F.col(epoch) - 1) * F.col(size)
    return rows.withColumn(used, F.least(F.col(size), left)).drop(own, of, text, size, words)


def documents_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents at the default weights."""
    return source_mix(documents(spark, tables_dir))
