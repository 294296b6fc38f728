"""Passages that occur more than once, found with a sparse suffix array.

A byte is removed when it lies in a string of ``length`` bytes that also starts elsewhere.
Comparing every suffix with every other would sort the whole corpus, so only suffixes at
anchors are sorted:

1. every ``length``-byte window is assigned the smallest hashed ``GRAM``-byte string inside
   it, its anchor.  Equal windows have equal anchors at equal offsets;
2. anchors whose string occurs only once are dropped, which leaves the repeated parts;
3. around every other anchor, the bytes its windows cover form its context.  Equal contexts
   collapse before the shuffle, then contexts with the same anchor meet in one task;
4. deep-shallow sorting orders them by the text after the anchor and by the text before it,
   read backwards.  Two windows are equal exactly when they are neighbours in both orders
   with long enough common prefixes;
5. the repeated windows return to their texts, where their union is cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.common import documents, record_batch, stored
from varejo.llm.suffixes import suffix_order

LENGTH = 200
GRAM = 100
# Contexts sorted together; an anchor's contexts always stay together.
BLOCK = 20_000

_SLICE = 1 << 20  # bytes of a text searched at a time
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int) -> np.ndarray:
    if base not in _powers:
        steps = np.full(_SLICE + LENGTH * 4, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` bytes from every position on."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE)[:n], out=sums[1:])
    hashed = (sums[gram:] - sums[:-gram]) * _power(_INVERSE)[: n - gram + 1]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ (hashed >> np.uint64(32))


def anchors(text: bytes, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """Rows ``hash, anchor, first, last``: windows starting from ``first`` to ``last`` share the anchor."""
    width, found = length - gram + 1, []
    for base in range(0, max(len(text) - length + 1, 0), _SLICE):
        data = np.frombuffer(text, np.uint8)[base : base + _SLICE + length - 1]
        hashed = _gram_hashes(data, gram)
        # Positions in the low bits make the leftmost of equal hashes the smallest.
        low = np.uint64((1 << 21) - 1)
        keys = (hashed & ~low) | np.arange(len(hashed), dtype=np.uint64)
        padded = np.concatenate((keys, np.full(-len(keys) % width, ~np.uint64(0)))).reshape(-1, width)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(keys) - width + 1
        smallest = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
        last = np.append(first[1:], count) - 1
        at = smallest[first]
        found.append(np.stack((hashed[at].view(np.int64), at + base, first + base, last + base), axis=1))
    return np.concatenate(found) if found else np.empty((0, 4), np.int64)


def repeated_windows(groups: list[list[tuple[bytes, int, int, int]]], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """Repeated bytes around anchors: ``(context number, start, end)`` relative to the anchor.

    A group holds the distinct contexts of one anchor.  A context is ``(bytes, at, low, copies)``:
    the anchor lies at ``at``, and windows start from ``at`` down to ``low`` bytes before it.
    Contexts are numbered through all groups.
    """
    contexts = [context for group in groups for context in group]
    most, low, copies = (np.array([c[i] for c in contexts]) for i in (1, 2, 3))
    places, prefixes = [], []
    for side in (lambda c: c[0][c[1] :], lambda c: c[0][: c[1]][::-1]):
        place, shared_before = [], []
        for group in groups:
            order, shared = suffix_order([side(c) for c in group])
            ranks = [0] * len(order)
            for rank, i in enumerate(order):
                ranks[i] = rank + len(shared_before)
            place += ranks
            shared_before += [-1, *shared[1:]]  # nothing is shared with another group
        places.append(np.array(place))
        prefixes.append(np.array(shared_before))
    found, since = [], np.full(len(contexts), -1)
    for offset in range(int(low.min()), int(most.max()) + 2):
        active = np.flatnonzero((low <= offset) & (offset <= most))
        repeated = np.zeros(len(contexts), bool)
        if active.size:
            # Strings agree up to a depth when no smaller common prefix lies between them.
            after = np.cumsum(prefixes[0] < length - offset)[places[0][active]]
            before = np.cumsum(prefixes[1] < offset)[places[1][active]]
            _, pair, sizes = np.unique(after * (len(contexts) + 1) + before, return_inverse=True, return_counts=True)
            repeated[active] = (sizes[pair] > 1) | (copies[active] > 1)
        opened, closed = repeated & (since < 0), ~repeated & (since >= 0)
        found += [(int(i), 1 - offset, length - int(since[i])) for i in np.flatnonzero(closed)]
        since[opened], since[closed] = offset, -1
    return found


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Removed bytes, number of removed runs and SHA-256 of what is left."""
    left, end, removed, runs = hashlib.sha256(), 0, 0, 0
    for start, stop in sorted(spans):
        if start > end or not runs:
            left.update(text[end:start])
            runs, removed, end = runs + 1, removed + stop - start, stop
        elif stop > end:
            removed, end = removed + stop - end, stop
    left.update(text[end:])
    return removed, runs, left.hexdigest()


_GRAMS = "gram long, key long, n int, times int"
_CONTEXTS = "gram long, key long, n int, anchor int, at int, low int, context binary"
_RANGES = "gram long, hashed long, start int, stop int"
_CUT = "key long, n int, n_removed long, n_spans long, kept_sha256 string"


def _grams(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, keys, sizes, times = [], [], [], []
        for text, key, n in zip(*(c.to_pylist() for c in batch.columns)):
            own, count = np.unique(anchors(text, length, gram)[:, 0], return_counts=True)
            grams.append(own)
            times.append(count)
            keys.append(np.full(len(own), key, np.int64))
            sizes.append(np.full(len(own), n, np.int32))
        columns = [np.concatenate(c) if c else np.empty(0) for c in (grams, keys, sizes, times)]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds)], names=["gram", "key", "n", "times"]
        )


def _contexts(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, key, n, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            found = anchors(text, length, gram)
            for own, at, first, last in found[np.isin(found[:, 0], np.array(wanted, np.int64))].tolist():
                rows.append((own, key, n, at, at - first, at - last, text[first : last + length]))
            if len(rows) > 50_000:
                yield record_batch(rows, _CONTEXTS)
                rows = []
        yield record_batch(rows, _CONTEXTS)


def _sorted_ranges(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by anchor; whole anchors are sorted in blocks."""
    groups: list[list[tuple]] = []
    size, current = 0, None

    def solved() -> pa.RecordBatch:
        rows = []
        alone = [g[0] for g in groups if len(g) == 1]
        for gram, hashed, context, at, low, copies in alone:
            if copies > 1:
                rows.append((gram, hashed, -at, length - low))
        several = [g for g in groups if len(g) > 1]
        if several:
            flat = [c for g in several for c in g]
            for i, start, stop in repeated_windows([[c[2:] for c in g] for g in several], length):
                rows.append((*flat[i][:2], start, stop))
        return record_batch(rows, _RANGES)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != current:
                if size > BLOCK:
                    yield solved()
                    groups, size = [], 0
                groups.append([])
                current = row[0]
            groups[-1].append(row)
            size += 1
    yield solved()


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, key, n, spans in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append((key, n, *cut(text, [(s["start"], s["stop"]) for s in spans])))
        yield record_batch(rows, _CUT)


def repeated_text(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Texts are UTF-8 bytes, NULL the empty text.  Every byte covered by a string of ``length``
    bytes that also starts anywhere else, in the same text or another row's, is removed;
    strings are judged on the input, so all copies go.  ``n_spans`` counts maximal removed
    runs and ``kept_sha256`` hashes the remaining bytes.  Of repeated rows all are removed.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("content"))
    # Rows without an id share one, so that joins keep them.
    row = F.coalesce("doc_id", F.lit(-1)).alias("row")
    base = base.select("*", row, F.xxhash64("content").alias("key"), F.octet_length("content").alias("n"))
    slim = stored(base.select("doc_id", "row", "key", "n", F.sha2("content", 256).alias("sha256")), "repeated-texts")
    texts = stored(slim.groupBy("key", "n").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "distinct-texts")

    grams = base.select("content", "key", "n").mapInArrow(lambda b: _grams(b, length, gram), _GRAMS)
    seen = grams.groupBy(F.col("gram").alias("g")).agg(
        F.min("key").alias("one"), F.max("key").alias("other"), F.max("times").alias("times")
    )
    seen = seen.where((F.col("one") != F.col("other")) | (F.col("times") > 1)).select("g")
    wanted = grams.join(seen, F.col("gram") == F.col("g")).groupBy("key", "n").agg(F.collect_set("gram").alias("grams"))
    wanted = wanted.join(texts.drop("copies"), ["key", "n"])
    own = ["row", "key", "n"]
    contexts = base.join(wanted, own).select("content", "key", "n", "grams")
    contexts = stored(contexts.mapInArrow(lambda b: _contexts(b, length, gram), _CONTEXTS), "contexts")
    contexts = contexts.withColumn("hashed", F.xxhash64("context", "at", "low"))

    distinct = contexts.groupBy("gram", "hashed", "context", "at", "low").agg(F.count("*").alias("copies"))
    ranges = distinct.repartition("gram").sortWithinPartitions("gram").mapInArrow(lambda b: _sorted_ranges(b, length), _RANGES)
    spans = contexts.select("gram", "hashed", "key", "n", "anchor").join(ranges, ["gram", "hashed"])
    span = F.struct((F.col("anchor") + F.col("start")).alias("start"), (F.col("anchor") + F.col("stop")).alias("stop"))
    spans = spans.groupBy("key", "n").agg(F.collect_set(span).alias("spans")).join(texts.where("copies = 1"), ["key", "n"])
    cuts = base.join(spans, own).select("content", "key", "n", "spans").mapInArrow(_cut_texts, _CUT)

    copied = (F.col("copies") > 1) & (F.col("n") >= length)  # the whole text starts elsewhere too
    results = texts.drop("row").join(cuts, ["key", "n"], "left").select(
        "key", "n",
        F.when(copied, F.col("n")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(b""), 256)).otherwise(F.col("kept_sha256")).alias("kept"),
    )
    return slim.join(results, ["key", "n"]).select(
        "doc_id", F.col("n").cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.coalesce("kept", "sha256").alias("kept_sha256"),
    )


def documents_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without its repeated passages of 200 bytes and more."""
    return repeated_text(documents(spark, tables_dir))
