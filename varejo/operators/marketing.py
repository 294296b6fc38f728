"""What posts tell about sales and trends: units around posts, misspelled lines, hashtag bursts."""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.functions.text import words
from varejo.operators import posts as P
from varejo.operators.joins import small_side


def line_names(sales: DataFrame) -> DataFrame:
    """``LINHA``: the distinct lower-cased line names of the sales."""
    return sales.where(F.col("LINHA").isNotNull()).select(F.lower("LINHA").alias("LINHA")).distinct()


def units_around_posts(sales: DataFrame, matches: DataFrame, days: int = 7) -> DataFrame:
    """``LINHA, id, created_at, units_before, units_after`` of every post about a line.

    ``matches`` has a row per lower-cased ``LINHA`` and post.  The sums take the line's sales of
    the ``days`` calendar days before and after the post's day, which itself counts for neither;
    a sum without sales is 0.

    Sales are first summed per line and day.  Every such total is then dealt to the days whose
    posts it lies close to, so posts and sales meet on equal days instead of a range.
    """
    daily = sales.where(F.col("LINHA").isNotNull() & F.col("DATA_VENDA").isNotNull())
    daily = daily.groupBy(F.lower("LINHA").alias("LINHA"), F.to_date("DATA_VENDA").alias("sold")).agg(F.sum("QTD_VENDA").alias("units"))
    apart = F.explode(F.array(*[F.lit(d) for d in range(-days, days + 1) if d])).alias("apart")
    near = daily.select("LINHA", "sold", "units", apart).withColumn("day", F.date_sub("sold", F.col("apart")))
    sums = [F.sum(F.when(side, F.col("units"))).alias(name) for name, side in (("before", F.col("apart") < 0), ("after", F.col("apart") > 0))]
    near = near.groupBy("LINHA", "day").agg(*sums)
    found = matches.withColumn("day", F.to_date("created_at")).join(near, ["LINHA", "day"], "left")
    return found.select(
        "LINHA", "id", "created_at",
        F.coalesce("before", F.lit(0)).cast("long").alias("units_before"), F.coalesce("after", F.lit(0)).cast("long").alias("units_after"),
    )


def _shortened(word: Column, errors: int) -> Column:
    """The word and all strings left after deleting up to ``errors`` of its characters."""
    found = last = F.array(word)
    for _ in range(errors):
        last = F.array_distinct(F.flatten(F.transform(last, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
            lambda at: F.concat(F.substring(w, F.lit(1), at - 1), F.substring(w, at + 1, F.length(w))),
        ))))
        found = F.array_union(found, last)
    return found


def misspelled_posts(posts: DataFrame, terms: DataFrame, lang: str, errors: int = 2) -> DataFrame:
    """``LINHA, id, word, errors`` of posts that only misspell a line's search term.

    ``terms`` has one row per ``LINHA`` with its ``term``.  The term's words are put together
    and compared with every word of the posts; a post counts when its closest word is at most
    ``errors`` inserted, deleted or replaced characters away and the exact search misses it.

    Two words that close have a string in common among those left after deleting up to
    ``errors`` characters of each, so distinct words and terms are joined on these strings.
    """
    targets = terms.select("LINHA", "term", F.array_join(words("term"), "").alias("target")).where("target <> ''").checkpoint()
    reach = targets.select(F.min(F.length("target")) - errors, F.max(F.length("target")) + errors).first()
    said = P.in_language(posts, lang).select("id", F.explode(F.array_distinct(words("text"))).alias("word"))
    said = said.where(F.length("word").between(*[F.lit(n or 0) for n in reach]))
    left = F.explode(_shortened(F.col("word"), errors)).alias("left")
    index = small_side(targets.select("LINHA", "target", F.explode(_shortened(F.col("target"), errors)).alias("left")))
    pairs = said.select("word").distinct().select("word", left).join(index, "left").select("LINHA", "target", "word").distinct()
    close = pairs.withColumn("errors", F.levenshtein("word", "target")).where(F.col("errors") <= errors)
    best = said.join(small_side(close.select("LINHA", "word", "errors")), "word").groupBy("LINHA", "id").agg(F.min(F.struct("errors", "word")).alias("best"))
    exact = P.search_many(posts, targets.select("LINHA", "term"), lang, keep=()).select("LINHA", "id")
    return best.join(exact, ["LINHA", "id"], "left_anti").select("LINHA", "id", "best.word", "best.errors")


def rising_runs(daily: list[int], totals: list[int], factor: float = 4.0) -> list[tuple[int, int, int]]:
    """``(first day, last day, posts)`` of the runs in which a hashtag is used unusually often.

    Every day is quiet, with the hashtag's overall share ``p`` of posts, or rising, with
    ``factor`` times its odds.  Days cost the negative logarithm of their likelihood and each
    start of a rise the logarithm of the number of days.  The cheapest labelling is taken, among
    equals the one with fewest rising days.
    """
    share = sum(daily) / sum(totals)
    risen = factor * share / (1 + (factor - 1) * share)
    start = log(len(totals))

    def cost(p: float, used: int, posts: int) -> float:
        return -(used * log(p) if used else 0.0) - ((posts - used) * log(1 - p) if posts > used else 0.0)

    quiet, rising, steps = (0.0, 0), (inf, 0), []
    for used, posts in zip(daily, totals):
        begun = (quiet[0] + start, quiet[1])
        steps.append((rising < quiet, begun < rising))
        ended, on = min(quiet, rising), min(begun, rising)
        quiet = (ended[0] + cost(share, used, posts), ended[1])
        rising = (on[0] + cost(risen, used, posts), on[1] + 1)
    runs, up, last = [], rising < quiet, len(totals) - 1
    for day in range(len(totals) - 1, -1, -1):
        from_rising, begins = steps[day]
        if up and begins:
            runs.append((day, last, sum(daily[day : last + 1])))
            up = False
        elif not up and from_rising:
            up, last = True, day - 1
    return runs[::-1]


def hashtag_bursts(posts: DataFrame, factor: float = 4.0) -> DataFrame:
    """``hashtag, first_day, last_day, posts`` of every sudden rise of a hashtag.

    Posts are counted once per id and hashtags without case.  Posts are summed per hashtag and
    day before anything meets, so a hashtag is one row with at most one entry per calendar day.
    """
    dated = posts.where(F.col("created_at").isNotNull()).select("id", "entities", F.to_date("created_at").alias("day"))
    days = {r["day"]: r["count"] for r in dated.select("id", "day").distinct().groupBy("day").count().collect()}  # one row per calendar day
    schema = "hashtag string, first int, last int, posts long"
    first = min(days, default=None)
    totals = [0] * ((max(days) - first).days + 1 if days else 0)
    for day, count in days.items():
        totals[(day - first).days] = count
    tags = dated.select("id", F.date_diff("day", F.lit(first)).alias("at"), F.explode(P.hashtag_texts()).alias("tag"))
    tags = tags.select("id", "at", F.lower("tag").alias("hashtag")).where("hashtag <> ''").distinct()
    used = tags.groupBy("hashtag", "at").agg(F.count("*").alias("n"))
    used = used.groupBy("hashtag").agg(F.collect_list(F.struct("at", "n")).alias("used"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for hashtag, entries in zip(*(c.to_pylist() for c in batch.columns)):
                daily = [0] * len(totals)
                for entry in entries:
                    daily[entry["at"]] = entry["n"]
                rows += [(hashtag, *run) for run in rising_runs(daily, totals, factor)]
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["hashtag", "first", "last", "posts"])

    day = lambda name: F.date_add(F.lit(first).cast("date"), F.col(name)).alias(f"{name}_day")
    return used.mapInArrow(found, schema).select("hashtag", day("first"), day("last"), "posts")
