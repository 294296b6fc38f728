"""Near duplicates by MinHash, with sequential Bayesian verification of the candidates.

Documents are sets of word shingles.  Two sets are linked when their Jaccard similarity
reaches the threshold, and documents are grouped by the links.

1. Documents with the same set collapse into one node.
2. A signature of 128 minimal hashes is cut into bands; nodes that agree on a band meet in
   a bucket.  A pair at the threshold of 80% shares none of the 32 bands once in 20 million.
3. Grouping needs only enough links to connect each group, not every pair.  So every bucket
   is first compared with one of its members, which then leaves it.  What is connected by
   now needs no further comparison.
4. The pairs still open, between different groups of one bucket, are compared in blocks of
   bounded size: first every document's most similar one is tried, then all that is left.
   Shingles that no other open document has bound the similarity that a pair can reach,
   which settles most documents that a large group leaves alone.
5. A comparison reads the signatures batch by batch.  After each batch, the hashes seen so
   far give the posterior distribution of the similarity (uniform prior); the pair is dropped
   once the threshold is less likely than ``MISS``.  Survivors are confirmed on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.common import documents, stored
from varejo.operators.components import connected_components
from varejo.operators.joins import small_side

SIMILARITY = 80  # per cent
HASHES = 128
BAND = 4
BATCH = 16
MISS = 1e-7
# Members of a bucket compared with each other in one piece (about 300 bytes each).  A larger
# bucket is copied once per this many members.
BLOCK = 4096

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_CACHED_WORDS = 1 << 20
_seeds = np.random.default_rng(42)
_FACTORS = _seeds.integers(1, 1 << 63, (HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _seeds.integers(0, 1 << 63, (HASHES, 1), np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SIGNED = "doc_id long, row_key long, n long, node binary, signature binary, bands array<long>"
_SIGNED_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("row_key", pa.int64()), ("n", pa.int64()), ("node", pa.binary()),
    ("signature", pa.binary()), ("bands", pa.list_(pa.int64())),
])


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes, shingle: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer words than
    a shingle has one, the whole sequence; a text without words has none.
    """
    words = text.translate(_LOWER).split()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(shingle, len(words))
    found = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for i in range(width):
        found = _mixed(found + codes[i : i + len(found)])
    return np.unique(found)


def _minima(hashed: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set."""
    parts = [(hashed[i : i + 2048] * _FACTORS + _SHIFTS).min(axis=1) for i in range(0, len(hashed), 2048)]
    return np.minimum.reduce(parts)


def _node(hashed: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashed.tobytes())


def _signed(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        sizes, nodes, minima = [], [], []
        for text in batch.column("content"):
            found = shingle_set(text.as_py() or b"", shingle, hashes)
            sizes.append(len(found))
            nodes.append(_node(found) if len(found) else None)
            minima.append(_minima(found) if len(found) else np.zeros(HASHES, np.uint64))
        lows = np.array(minima, np.uint64).reshape(-1, HASHES // BAND, BAND)
        bands = np.tile(np.arange(HASHES // BAND, dtype=np.uint64), (len(lows), 1))
        for i in range(BAND):
            bands = _mixed(bands + lows[:, :, i])
        signatures = lows.reshape(-1, HASHES).astype(np.uint16)
        columns = [batch.column("doc_id"), batch.column("row_key"), sizes, nodes, [s.tobytes() for s in signatures], list(bands.view(np.int64))]
        arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _SIGNED_ARROW)]
        yield pa.RecordBatch.from_arrays(arrays, schema=_SIGNED_ARROW)


def needed_matches(similarity: int, miss: float = MISS) -> list[tuple[int, int]]:
    """``(hashes seen, least matches)``: with fewer matches, the similarity is below the threshold.

    After ``m`` matches in ``n`` hashes the similarity has the posterior Beta(m+1, n-m+1).
    It reaches ``t`` with the probability of at most ``m`` hits in ``n+1`` draws of chance ``t``.
    """
    t, rules = similarity / 100, []
    for seen in range(BATCH, HASHES + 1, BATCH):
        likely, least = 0.0, -1
        while likely < miss:
            least += 1
            likely += comb(seen + 1, least) * t**least * (1 - t) ** (seen + 1 - least)
        rules.append((seen, least))
    return rules


def _possible(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, rules: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the pairs ``a[i], b[j]`` of signatures that no batch rules out, and their matches."""
    left, matches, before = np.arange(len(i)), np.zeros(len(i), np.int64), 0
    for seen, least in rules:
        matches += (a[i[left], before:seen] == b[j[left], before:seen]).sum(axis=1)
        stays = matches >= least
        left, matches, before = left[stays], matches[stays], seen
    return left, matches


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def _likely_pairs(batches: Iterator[pa.RecordBatch], rules: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = np.arange(batch.num_rows)
        left, _ = _possible(_signatures(batch.column("sig_a")), _signatures(batch.column("sig_b")), every, every, rules)
        yield batch.select(["a", "b"]).take(pa.array(left))


def _most_similar(i: np.ndarray, j: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Numbers of the pairs that have the most matches of one of their ends."""
    ends, pairs = np.concatenate((i, j)), np.tile(np.arange(len(i)), 2)
    order = np.lexsort((-matches[pairs], ends))
    return np.unique(pairs[order][np.unique(ends[order], return_index=True)[1]])


def _open_pairs(
    batches: Iterator[pa.RecordBatch], rules: list[tuple[int, int]], similarity: int, best: bool
) -> Iterator[pa.RecordBatch]:
    """Likely pairs between different groups of each piece; rows arrive sorted by piece.

    With ``best``, only the most similar ones of every node.
    """
    rest = None
    kept = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def solved(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        piece = np.stack([rows[c].to_numpy() for c in ("key", "low", "high")], axis=1)
        starts = np.flatnonzero(np.concatenate(([True], (piece[1:] != piece[:-1]).any(axis=1))))
        nodes = np.array(rows["node"].to_pylist(), object)
        signatures, own = _signatures(rows["signature"]), rows["own"].to_numpy()
        parts = np.unique([part.hex() for part in rows["part"].to_pylist()], return_inverse=True)[1]
        n, common = rows["n"].to_numpy(), rows["n"].to_numpy() - rows["alone"].to_numpy()
        for start, end in zip(starts, [*starts[1:], len(piece)]):
            _, low, high = piece[start]
            first = np.arange(start, end)
            second = first[own[first] == high]
            first = first[own[first] == low]
            found = []
            for some in np.array_split(first, len(first) // 128 + 1):
                most = np.minimum(common[some][:, None], common[second][None, :])
                near = most * (100 + similarity) >= (n[some][:, None] + n[second][None, :]) * similarity
                i, j = np.nonzero(near & (parts[some][:, None] != parts[second][None, :]))
                i, j = some[i], second[j]
                if low == high:
                    i, j = i[i < j], j[i < j]
                left, matches = _possible(signatures, signatures, i, j, rules)
                found.append((i[left], j[left], matches))
            i, j, matches = (np.concatenate(part) for part in zip(*found))
            if best:
                left = _most_similar(i, j, matches)
                i, j = i[left], j[left]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[i], pa.binary()), pa.array(nodes[j], pa.binary())], schema=kept)

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        last = {c: rows[c][-1] for c in ("key", "low", "high")}
        same = np.logical_and.reduce([rows[c].to_numpy() == v.as_py() for c, v in last.items()])
        cut = int(np.argmax(same))  # rows of one piece are neighbours
        if cut:
            yield from solved(rows.slice(0, cut))
        rest = rows.slice(cut)
    if rest is not None and rest.num_rows:
        yield from solved(rest)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        found = [shingle_set(text.as_py(), shingle, hashes) for text in batch.column(0)]
        nodes = pa.array([_node(s) for s in found], pa.binary())
        yield pa.RecordBatch.from_arrays([nodes, pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], names=["node", "hashed"])


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


class _Links:
    """Verifies pairs of nodes against the corpus they come from."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, shingle: int, similarity: int):
        self.docs, self.nodes, self.shingle, self.similarity = docs, nodes, shingle, similarity
        self.rules = needed_matches(similarity)

    def likely(self, pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` whose signatures leave the threshold possible."""
        for side in "ab":
            own = self.nodes.select(F.col("node").alias(side), F.col("signature").alias(f"sig_{side}"))
            pairs = pairs.join(own, side)
        rules = self.rules
        return pairs.mapInArrow(lambda batches: _likely_pairs(batches, rules), "a binary, b binary")

    def sets(self, nodes: DataFrame) -> DataFrame:
        """``node, hashed``: the whole shingle sets of the given nodes, from their texts."""
        wanted = small_side(nodes.distinct().join(self.nodes, "node").select("row_key"))
        texts = self.docs.withColumn("row_key", _row_key()).join(wanted, "row_key", "left_semi")
        shingle = self.shingle
        return texts.select(F.col("text").cast("binary")).mapInArrow(lambda b: _sets(b, shingle), "node binary, hashed array<long>")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` whose whole sets are similar enough."""
        pairs = stored(pairs, "minhash-likely")
        sets = self.sets(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        for side in "ab":
            pairs = pairs.join(sets.toDF(side, f"set_{side}"), side)
        common = F.size(F.array_intersect("set_a", "set_b"))
        either = F.size("set_a") + F.size("set_b") - common
        return stored(pairs.where(common * 100 >= either * self.similarity).select("a", "b"), "minhash-links")

    def alone(self, nodes: DataFrame) -> DataFrame:
        """``node, alone``: number of shingles that none of the other given nodes has."""
        each = self.sets(nodes).select("node", F.explode("hashed").alias("shingle"))
        owners = each.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"))
        return owners.where("node = other").groupBy("node").agg(F.count("*").alias("alone"))


def _first_links(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of each bucket's members with one of them, and the buckets without that one."""
    heads = members.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head != last")
    rows = members.join(heads, "key").where("node != head")
    return rows.select(F.col("head").alias("a"), F.col("node").alias("b")).distinct(), rows.select("key", "node")


def _rough_parts(links: DataFrame) -> DataFrame:
    """``node, part``: a linked node that each node reaches, mostly the smallest.

    Nodes of one part are connected; a group may still have several parts, which costs
    further comparisons but loses none.
    """
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("end"))
    parts = both.groupBy(F.col("end.a").alias("node")).agg(F.min("end.b").alias("part"))
    parts = stored(parts.select("node", F.least("node", "part").alias("part")), "minhash-parts")
    ahead = parts.toDF("part", "next")
    for _ in range(2):
        parts = parts.join(ahead, "part").select("node", F.col("next").alias("part"))
    return parts


def _open_members(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``key, node, part`` of the buckets whose members belong to different groups."""
    rows = members.select("key", "node").join(parts.toDF("node", "part"), "node", "left")
    rows = rows.select("key", "node", F.coalesce("part", "node").alias("part"))
    several = rows.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x != y")
    return stored(rows.join(several, "key", "left_semi"), "minhash-open")


def _open_links(members: DataFrame, alone: DataFrame, links: _Links, best: bool) -> DataFrame:
    """Likely pairs between the groups of each bucket, compared in pieces of bounded size."""
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit("block")), "blocks").cast("int").alias("own")
    rows = members.join(sizes, "key").select("key", "node", "part", "blocks", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "part")
    about = links.nodes.select("node", "n", "signature").join(alone, "node", "left").fillna(0, ["alone"])
    piece = ["key", "low", "high"]
    rows = rows.join(about, "node").repartition(*piece).sortWithinPartitions(*piece)
    rules, similarity = links.rules, links.similarity
    return rows.mapInArrow(lambda batches: _open_pairs(batches, rules, similarity, best), "a binary, b binary").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over sets that share at least
    ``similarity`` per cent of their joint shingles; the row with that id is kept.  Texts
    that are NULL or have no words have no shingles and are linked with nothing: they keep
    their own id.  Rows without an id take part and are never kept; a group without any id
    has a NULL ``component_id``.  Repeated rows belong together and are kept alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    content = F.col("text").cast("binary").alias("content")
    rows = docs.select("doc_id", _row_key().alias("row_key"), content)
    rows = stored(rows.mapInArrow(lambda batches: _signed(batches, shingle), _SIGNED), "minhash-rows")
    same = rows.where("n > 0").groupBy("node")
    own = [F.first(c).alias(c) for c in ("n", "signature", "bands")]
    nodes = stored(same.agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), *own), "minhash-nodes")

    verify = _Links(docs, nodes, shingle, similarity)
    pairs, members = _first_links(nodes.select(F.explode("bands").alias("key"), "node"))
    links = verify.confirmed(verify.likely(pairs))
    members, alone = _open_members(members, _rough_parts(links)), None
    for best in (True, False):
        if members.isEmpty():
            break
        if alone is None:
            alone = stored(verify.alone(members.select("node")), "minhash-alone")
        links = links.unionByName(verify.confirmed(_open_links(members, alone, verify, best)))
        members = _open_members(members, _rough_parts(links)) if best else members

    parts = connected_components(links)
    grouped = nodes.join(parts, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("part"))
    least = grouped.groupBy("part").agg(F.min("first_id").alias("least_id"))
    labels = grouped.join(least, "part").select("node", "least_id")
    group = F.when(F.col("n") > 0, F.col("least_id")).otherwise(F.col("doc_id"))
    return rows.join(labels, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), group.alias("component_id"),
        F.coalesce(F.col("doc_id") == group, F.lit(False)).alias("kept"),
    )


def documents_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(documents(spark, tables_dir), shingle=2, similarity=80)
