"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's
word shingles.  Fingerprints that differ in few bits are linked, and documents are
grouped by the links.

Candidates come from bit masks with a structure that leaves no pair out.  Every bit
position gets a code word of ``radius + 1`` bits, and every non-zero code ``v`` gives one
table whose mask keeps the positions with an odd inner product with ``v``.  At most
``radius`` differing positions span at most ``radius`` dimensions, so some ``v`` is
orthogonal to all of them: in that table, both fingerprints have the same key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from varejo.llm.common import documents, free_name, stored
from varejo.operators.components import connected_components

BITS = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of UTF-8 text over shingles of ``shingle`` words, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer words
    is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = b"".join(map(xxh64_digest, shingles, repeat(seed)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle) for text in batch.column("content").to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], names=["doc_id", "bits"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("content"))
    return rows.mapInArrow(hashed, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which one hides all differing positions of any pair within ``radius``."""
    codes = range(1, 1 << (radius + 1))
    code_of = [codes[i % len(codes)] for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (code_of[i] & v).bit_count() % 2) for v in codes]


@lru_cache(maxsize=None)
def _split(mask: int, radius: int) -> list[int]:
    """``mask`` with each of ``radius + 1`` parts of its hidden positions added in turn.

    Of ``radius`` differing positions at least one part has none.
    """
    hidden = [i for i in range(BITS) if not mask >> i & 1]
    return [_signed((mask | sum(1 << i for i in hidden[part :: radius + 1])) % 2**BITS) for part in range(radius + 1)]


def _finer_keys(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = np.array([_split(m, radius) for m in batch.column("mask").to_pylist()], np.int64).reshape(-1)
        bits = np.repeat(batch.column("bits").to_numpy(), radius + 1)
        yield pa.RecordBatch.from_arrays([pa.array(bits), pa.array(masks)], names=["bits", "mask"])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links_in_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link every fingerprint of a bucket to the smallest one that it reaches inside the bucket."""
    for batch in batches:
        low, high = [], []
        for bucket in batch.column("members"):
            bits = np.sort(bucket.values.to_numpy())
            near = np.bitwise_count((bits[:, None] ^ bits[None, :]).view(np.uint64)) <= radius
            label = np.arange(len(bits))
            while True:
                nearest = np.where(near, label[None, :], len(bits)).min(axis=1)
                if (nearest == label).all():
                    break
                label = nearest
            moved = label != np.arange(len(bits))
            low.append(bits[label[moved]])
            high.append(bits[moved])
        columns = [np.concatenate(part) if part else np.empty(0, np.int64) for part in (low, high)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["low", "high"])


def near_links(distinct: DataFrame, radius: int = 3, bucket: int = 256) -> DataFrame:
    """Links that connect exactly the fingerprints within ``radius`` of each other, and what they reach.

    ``distinct`` has one column ``bits`` without repeats.  A bucket with more than
    ``bucket`` members is dealt out again over more bit positions, until all buckets are
    small; a bucket gives fewer links than it has members.
    """
    bucket = max(bucket, 1 << radius)  # fewer hidden bits than parts leave no larger bucket
    mask = F.explode(F.array([F.lit(_signed(m)) for m in covering_masks(radius)]))
    keyed, links = distinct.select("bits", mask.alias("mask")), None
    while True:
        keyed = stored(keyed.withColumn("key", F.col("bits").bitwiseAND(F.col("mask"))), "simhash-keys")
        sizes = keyed.groupBy(F.col("mask").alias("m"), F.col("key").alias("k")).count().where("count > 1")
        shared = stored(
            keyed.join(sizes, (F.col("mask") == F.col("m")) & (F.col("key") == F.col("k"))).select(*keyed.columns, "count"),
            "simhash-shared",
        )
        found = (
            shared.where(F.col("count") <= bucket)
            .groupBy("mask", "key")
            .agg(F.collect_list("bits").alias("members"))
            .select("members")
            .mapInArrow(lambda batches: _links_in_buckets(batches, radius), "low long, high long")
        )
        links = found if links is None else links.union(found)
        crowded = shared.where(F.col("count") > bucket)
        if crowded.isEmpty():
            return links
        keyed = crowded.select("bits", "mask").mapInArrow(lambda batches: _finer_keys(batches, radius), "bits long, mask long")
        keyed = keyed.distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest id
    reachable over fingerprints that differ in at most ``radius`` bits.  Texts that are
    NULL or have no words share fingerprint zero and are linked like any others.  Rows
    without an id take part; a group without any id has a NULL ``component_id``.
    """
    rows = stored(fingerprints(docs, shingle, id_column, text_column), "simhash-fingerprints")
    smallest = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    parts = connected_components(near_links(smallest.select("bits"), radius))
    grouped = smallest.join(parts, F.col("bits") == F.col("node"), "left").select(
        F.col("bits").alias("own"), F.coalesce("component", "bits").alias("part"), "first_id"
    )
    least = grouped.groupBy("part").agg(F.min("first_id").alias("component_id"))
    labels = grouped.drop("first_id").join(least, "part")
    return rows.join(labels, F.col("bits") == F.col("own")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest id.

    All columns are kept.  Rows that share an id count as one document, of which one row
    stays; rows without an id all stay.
    """
    own = free_name(docs, "own_id")
    found = near_duplicates(docs.where(F.col("doc_id").isNotNull()), shingle, radius)
    first = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(own))
    named = docs.join(first, F.col("doc_id") == F.col(own), "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document: three-word shingles, at most three differing bits."""
    return near_duplicates(documents(spark, tables_dir), shingle=3, radius=3)
