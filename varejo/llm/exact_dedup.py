"""Exact duplicates found with compressed radix tries.

Every text, white space runs reduced to one space, is inserted as a whole byte
string into a Patricia trie whose terminal nodes keep the smallest document id.

1. Each scan task keeps its own trie.  Copies inside a task collapse there, so a
   text that owns a third of all rows leaves a task as one row.  A trie beyond its
   memory budget hands its largest subtree on and frees it; texts met again later
   simply start a new terminal.
2. The surviving texts are partitioned by byte length and content hash.  A second
   trie per length and hash compares whole byte strings and names the overall owner.
3. Rows find their owner through the terminal of their own task, a join key that
   never has more rows than one task held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.common import documents, free_name, record_batch, single_spaced, stored

# Bytes of text one task's trie holds before it hands subtrees on.
TRIE_BYTES = 64 << 20

_LOCAL = "doc_id long, row long, owner_row long, text_sha256 string, content binary, copies long"
_OVERALL = "owner_row long, keep_id long, keep_row long, group_size long"


# Rough size of one member of a terminal.
_MEMBER_BYTES = 100


class _Node:
    __slots__ = ("label", "children", "members")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.members: list | None = None


def _common_prefix(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix of ``a`` and ``b[at:]``, by bisection."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if b.startswith(a[low:mid], at + low):
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Byte strings in a compressed radix trie; each terminal lists its members."""

    def __init__(self):
        self.root = _Node(b"")
        self.weight: dict[int, int] = {}  # bytes inserted below each child of the root

    def insert(self, text: bytes, member) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.weight[text[0]] = self.weight.get(text[0], 0) + len(text) - at
            elif not text.startswith(child.label, at):
                same = _common_prefix(child.label, text, at)
                upper = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                child = node.children[text[at]] = upper
            node, at = child, at + len(child.label)
        if node.members is None:
            node.members = []
        node.members.append(member)
        if text:
            self.weight[text[0]] = self.weight.get(text[0], 0) + _MEMBER_BYTES

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, list]]:
        """Remove and yield ``(text, members)`` of one subtree of the root, or of everything."""
        if first is None:
            stack = [(self.root, b"")]
            self.root, self.weight = _Node(b""), {}
        else:
            stack = [(self.root.children.pop(first), b"")]
            del self.weight[first]
        while stack:
            node, above = stack.pop()
            text = above + node.label
            if node.members is not None:
                yield text, node.members
            stack.extend((child, text) for child in node.children.values())


def _rank(member: tuple) -> tuple:
    """Smallest id first, rows without an id last, then row order."""
    doc_id, row = member[0], member[1]
    return (doc_id is None, doc_id if doc_id is not None else 0, row)


def _owners_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()

    def rows(terminals):
        out = []
        for text, members in terminals:
            owner, digest = min(members, key=_rank), hashlib.sha256(text).hexdigest()
            for m in members:
                own = m is owner
                out.append((*m, owner[1], digest, text if own else None, len(members) if own else None))
        return record_batch(out, _LOCAL)

    for batch in batches:
        for doc_id, row, text in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(text, (doc_id, row))
        while sum(trie.weight.values()) > TRIE_BYTES:
            yield rows(trie.take(max(trie.weight, key=trie.weight.get)))
    yield rows(trie.take())


def _owners_overall(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by length and hash, so a trie ends when these change."""
    trie, key = PatriciaTrie(), None

    def rows(terminals):
        for _, members in terminals:
            keep = min(members, key=_rank)
            size = sum(m[2] for m in members)
            for m in members:
                yield m[1], keep[0], keep[1], size

    for batch in batches:
        out = []
        for doc_id, row, copies, text, hashed in zip(*(c.to_pylist() for c in batch.columns)):
            if key != (len(text), hashed):
                out += rows(trie.take())
                key = (len(text), hashed)
            trie.insert(text, (doc_id, row, copies))
        yield record_batch(out, _OVERALL)
    yield record_batch(list(rows(trie.take())), _OVERALL)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after each run of ASCII white space is replaced
    by one space; NULL counts as the empty text.  ``keep_id`` is the smallest id of
    the group (rows without an id come last) and ``kept`` marks the one row that
    stays, also when a row is repeated with its id.  An empty table gives no rows;
    other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(single_spaced(F.col(text_column)), F.lit("")).cast("binary").alias("content"),
    )
    local = stored(rows.mapInArrow(_owners_in_task, _LOCAL), "exact-dedup")
    owners = (
        local.where(F.col("content").isNotNull())
        .select("doc_id", "row", "copies", "content", F.xxhash64("content").alias("hash"))
        .repartition(F.octet_length("content"), "hash")
        .sortWithinPartitions(F.octet_length("content"), "hash")
        .mapInArrow(_owners_overall, _OVERALL)
    )
    return (
        local.select("doc_id", "row", "owner_row", "text_sha256")
        .join(owners, "owner_row")
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without later copies: of equal texts the smallest ``doc_id`` stays.

    All columns are kept.  A row repeated with its id stays once, and a row without
    an id stays only when no other row has its text.
    """
    found = exact_duplicates(docs)
    sha, keep_id = free_name(docs, "sha"), free_name(docs, "keep_id")
    kept = found.where("kept").select(F.col("doc_id").alias(keep_id), F.col("text_sha256").alias(f"{sha}_kept"))
    text = F.coalesce(single_spaced(F.col("text")), F.lit(""))
    marked = docs.withColumn(sha, F.sha2(text.cast("binary"), 256))
    same = marked["doc_id"].eqNullSafe(kept[keep_id]) & (marked[sha] == kept[f"{sha}_kept"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", sha]).drop(sha)


def documents_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner and group size of every document's text."""
    return exact_duplicates(documents(spark, tables_dir))
