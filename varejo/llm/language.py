"""Language prediction with rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, words set apart
by a blank) in order of frequency.  A document takes the language whose profile puts its
own frequent n-grams at the closest ranks: the out-of-place distance sums the rank
differences, and an n-gram missing from a profile costs the profile's full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varejo.llm.common import documents, record_batch

PROFILE = 400
# About so many documents per language are counted for its profile.
SAMPLE = 1000
UNKNOWN = "und"
_CODE = 21  # bits of a Unicode code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the whole text as numbers, with their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(_letters()[points], points, 0).astype(np.uint64)
    points = np.concatenate(([0], points, [0])).astype(np.uint64)
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    pairs = points[:-1] << np.uint64(_CODE) | points[1:]
    triples = pairs[:-1] << np.uint64(_CODE) | points[2:]
    inner = points[1:-1] != 0  # a blank may start or end an n-gram, not lie inside
    grams = np.sort(np.concatenate((points[points != 0], pairs, triples[inner])))
    if not grams.size:
        return grams, np.empty(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def ranked_grams(text: str | None, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, ties in n-gram order; empty without a letter."""
    grams, counts = gram_counts(text)
    if grams.size == 0 or grams[-1] == 0:
        return grams[:0]
    return grams[np.lexsort((grams, -counts))[:size]]


class Profiles:
    """Rank of every known n-gram in every language."""

    def __init__(self, ranks: dict[str, list[int]], size: int = PROFILE):
        self.languages, self.size = sorted(ranks), size
        self.grams = np.unique(np.array([g for grams in ranks.values() for g in grams], np.uint64))
        self.rank = np.full((len(self.grams) + 1, len(ranks)), -1, np.int64)  # the last row stands for unknown n-grams
        for column, language in enumerate(self.languages):
            at = np.searchsorted(self.grams, np.array(ranks[language], np.uint64))
            self.rank[at, column] = np.arange(len(at))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness, 1 for equal ranks and 0 for none in common."""
        own = ranked_grams(text, self.size)
        if own.size == 0 or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == own
        rank = self.rank[np.where(known, at, len(self.grams))]
        distance = np.where(rank < 0, self.size, np.abs(rank - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE, sample: int = SAMPLE) -> Profiles:
    """Profiles from ``doc_id, text, lang`` rows; rows without text or language are left out.

    Every language contributes about ``sample`` documents, chosen by a hash of the id.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Profiles({}, size)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                grams, counts = gram_counts(text)
                letters = grams != 0
                columns = [pa.array([lang] * int(letters.sum())), grams[letters].astype(np.int64), counts[letters]]
                yield pa.RecordBatch.from_arrays(
                    [columns[0].cast(pa.string()), *map(pa.array, columns[1:])], names=["lang", "gram", "n"]
                )

    grams = drawn.select("text", "lang").mapInArrow(counted, "lang string, gram long, n long")
    totals = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place")
    ranks: dict[str, list[int]] = {}
    for row in top.collect():
        ranks.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranks, size)


def predict_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text alone.

    ``und`` with score 0 stands for texts that are NULL or have no letter.  Equal distances
    go to the first language in code point order; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            rows = [(doc_id, *shared.value.predict(text)) for doc_id, text in zip(ids, texts)]
            yield record_batch(rows, schema)

    schema = "doc_id long, lang_pred string, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predicted, schema)


def fold(doc_id, folds: int):
    """Fold of a document: CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def documents_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out from learning."""
    docs = documents(spark, tables_dir)
    profiles = learn_profiles(docs.where(fold("doc_id", 4) != 2))
    found = predict_language(docs, profiles)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
