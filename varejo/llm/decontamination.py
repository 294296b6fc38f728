"""Benchmark questions in training texts, also with other numbers, names and units.

Texts and benchmark items are reduced to templates: words without case and punctuation,
with a typed placeholder for every number, unit and name.  Windows of five template words,
or more where placeholders crowd, are joined on their hash.  Where an item has too few other
words for that, its exact words are joined.  Matches that lie in a text as they lie in the item are
one occurrence.  The values behind its placeholders are then compared: a question that was
given new values puts the same new value wherever the item repeats the old one.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from varejo.llm.common import documents, free_name, record_batch, stored
from varejo.sources.tables import read_table

WINDOW = 5
# An occurrence counts when it has this share of the item's windows, or so many windows if the
# item is long: nine windows are thirteen words in a row.
SHARE, ENOUGH = 0.8, 9
NEARBY = 10  # most words put in or left out within an occurrence
LITERALS = 3  # least words of a template window that are not placeholders
LONGEST = 15  # most words of a template window
# Most item windows whose hashes are sent to every task to skip others early; beyond it, none is skipped.
HASHES = 2_000_000
CACHE_ENTRIES = 1_000_000

UNITS = frozenset(
    "mm cm km mg kg ml mph kmh % percent inch inches feet foot yards mile miles meter meters metre metres"
    " gram grams pound pounds ounce ounces liter liters litre litres second seconds minute minutes hour hours"
    " day days week weeks month months year years dollar dollars euro euros cent cents degrees".split()
)
NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*")

# Low bits of a word's code.
_CAPITAL, _ENDS, _EMPTY, _SLOT = 1, 2, 4, 8
_FLAGS = 15
_NAME_CODE = xxh3_64_intdigest(b"<name>") & ~_FLAGS
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _core(word: str) -> str:
    return word.strip(".,;:!?\"'()[]{}*#&|-") or word.strip(".,;:!?\"'()[]{}*#&|-%")


class _Codes(dict):
    """Code of every word form: a hash of its template word, and flags."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        core = _core(word)
        flags = _ENDS if word.rstrip("\"')]").endswith((".", "!", "?", ":")) else 0
        if not core:
            flags |= _EMPTY
        elif NUMBER.fullmatch(core):
            core, flags = "<number>", flags | _SLOT
        elif core.lower() in UNITS:
            core, flags = "<unit>", flags | _SLOT
        elif core[0].isupper() and core[1:].islower():
            flags |= _CAPITAL
        self[word] = code = xxh3_64_intdigest(core.lower().encode("utf-8", "replace")) & ~_FLAGS | flags
        return code


class _ExactCodes(dict):
    """Hash of every word form without case and punctuation; arithmetic signs keep theirs."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        core = _core(word).lower() or (word if word in ("*", "-", "%") else "")
        self[word] = code = xxh3_64_intdigest(core.encode("utf-8", "replace"), seed=1) if core else 0
        return code


def _hashes(coded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to its end."""
    powers = np.full(len(coded) + 1, _BASE, np.uint64)
    inverse = np.full(len(coded) + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((coded ^ (coded >> np.uint64(31))) * np.cumprod(powers)[:-1])))
    hashed = (sums[ends] - sums[starts]) * np.cumprod(inverse)[starts]
    return (hashed ^ (hashed >> np.uint64(29))).view(np.int64)


class Cutter:
    """Cuts texts into windows: start, hash, values behind the placeholders, and number of exact words.

    The last is 0 for template windows.  An item gets one window per start.  Other texts get
    the windows that may equal an item's: ``sizes`` are the items' numbers of exact words and
    ``hashes`` their sorted window hashes, or None to keep all windows.
    """

    def __init__(self, sizes: list[int] | None = None, hashes: np.ndarray | None = None):
        self.sizes = sizes
        self.hashes = None if hashes is None else np.append(hashes, np.iinfo(np.int64).max)
        self.codes, self.exact_codes = _Codes(), _ExactCodes()

    def windows(self, text: str | None) -> list[tuple[int, int, str, int]]:
        words = (text or "").replace("\n", ". ").split()
        coded = np.fromiter(map(self.codes.__getitem__, words), np.uint64, len(words))
        flags = (coded & np.uint64(_FLAGS)).astype(np.int64)
        after_end = np.concatenate(([True], (flags[:-1] & _ENDS) > 0))[: len(words)]
        name = ((flags & _CAPITAL) > 0) & ~after_end
        coded = np.where(name, np.uint64(_NAME_CODE), coded & ~np.uint64(_FLAGS))
        filled = np.flatnonzero((flags & _EMPTY) == 0)
        coded, slot = coded[filled], (name | ((flags & _SLOT) > 0))[filled]
        n = len(coded)
        if not n:
            return []
        # A template window ends with its third literal, but has five words at least.
        starts = np.arange(n)
        literals = np.concatenate((np.flatnonzero(~slot), np.full(LITERALS, n + LONGEST)))
        before = np.concatenate(([0], np.cumsum(~slot)))
        ends = np.maximum(starts + WINDOW, literals[before[:-1] + LITERALS - 1] + 1)
        whole = (ends <= n) & (ends - starts <= LONGEST)
        found = self._kept(coded, starts[whole], ends[whole], 0)
        sizes = self.sizes
        if sizes is None:
            sizes = [min(n, WINDOW)] if n < WINDOW or not whole[: n - WINDOW + 1].all() else []
        if sizes:
            exact = np.fromiter(map(self.exact_codes.__getitem__, words), np.uint64, len(words))
            # Signs between two numbers belong to the second one.
            signs = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.where((flags & _EMPTY) > 0, exact, np.uint64(0)))))[filled]
            between = np.concatenate((np.zeros(1, np.uint64), np.diff(signs)))
            exact = exact[filled] + np.where(slot & np.concatenate(([False], slot[:-1])), between, np.uint64(0)) * np.uint64(3)
        for size in sizes:
            first = starts[: max(0, n - size + 1)]
            if size == WINDOW:
                crowded = before[first + size] - before[first] < LITERALS
                first = first[crowded & ~whole[first]] if self.sizes is None else first[crowded]
            found += self._kept(exact, first, first + size, size)
        return [
            (s, h, "" if size else " ".join(words[filled[j]].strip(".,;:!?\"'()").lower() for j in range(s, e) if slot[j]), size)
            for s, e, h, size in found
        ]

    def _kept(self, coded: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int, int, int]]:
        hashed = _hashes(coded, starts, ends) ^ size
        if self.hashes is not None:
            at = np.searchsorted(self.hashes, hashed)
            known = np.flatnonzero(self.hashes[at] == hashed)
            starts, ends, hashed = starts[known], ends[known], hashed[known]
        return [(s, e, h, size) for s, e, h in zip(starts.tolist(), ends.tolist(), hashed.tolist())]


def text_windows(texts: DataFrame, sizes: list[int] | None = None, hashes: np.ndarray | None = None) -> DataFrame:
    """``row, id, start, window, slots, exact`` of the windows of ``row, id, text`` rows; see ``Cutter``."""
    shared = texts.sparkSession.sparkContext.broadcast((sizes, hashes))
    schema = "row long, id long, start int, window long, slots string, exact int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(*shared.value)
        for batch in batches:
            columns = (c.to_pylist() for c in batch.columns)
            yield record_batch([(row, own, *w) for row, own, text in zip(*columns) for w in cutter.windows(text)], schema)

    return texts.select("row", "id", "text").mapInArrow(cut, schema)


def occurrence(places: list[tuple[int, str, int, str]], item_windows: int) -> tuple[int, bool] | None:
    """Windows found in the best occurrence of an item in a text, and whether its values are the item's.

    ``places`` are ``start, slots, item_start, item_slots`` of equal windows.
    """
    enough = min(ENOUGH, math.ceil(item_windows * SHARE))
    if len({place[2] for place in places}) < enough:
        return None
    shifts = defaultdict(list)
    for start, slots, item_start, item_slots in set(places):
        shifts[start - item_start].append((item_start, slots, item_slots))
    slack = min(NEARBY, item_windows // 2)
    best = None
    for shift in shifts:
        chosen: dict[int, tuple[str, str]] = {}
        for away in sorted(range(-slack, slack + 1), key=abs):
            for item_start, *values in shifts.get(shift + away, ()):
                chosen.setdefault(item_start, tuple(values))
        if len(chosen) < enough:
            continue
        changed = [(old, new) for new, old in chosen.values() if new != old]
        verbatim = len(chosen) - len(changed) >= enough
        changes = {pair for old, new in changed for pair in zip(old.split(" "), new.split(" "))}
        # One window alone is too little to know a question by when its values differ.
        if verbatim or (len(chosen) > 1 and len(changes) == len({old for old, _ in changes})):
            best = max(best or (False, 0), (verbatim, len(chosen)))
    return best and (best[1], best[0])


def _keyed(rows: DataFrame, own: str) -> DataFrame:
    """``row, id, text`` of the rows with text; equal rows share their key, also without an id."""
    return rows.select(_row_key(own).alias("row"), F.col(own).cast("long").alias("id"), "text").dropna(subset=["text"])


def _row_key(own: str) -> Column:
    return F.xxhash64(F.col(own).cast("long"), F.col("text"))


def _matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The columns of ``contaminated`` after the key of the document's row."""
    known = stored(text_windows(_keyed(benchmark, "item_id").where("id IS NOT NULL").distinct()), "benchmark-windows")
    sizes = [r[0] for r in known.select("exact").where("exact > 0").distinct().collect()]
    hashes = known.select("window").distinct().limit(HASHES + 1).toArrow()["window"].to_numpy()
    found = text_windows(_keyed(docs, "doc_id"), sizes, np.sort(hashes) if len(hashes) <= HASHES else None)
    counts = known.groupBy(F.col("row").alias("of")).agg(F.count("*").alias("item_windows"))
    known = known.select(
        F.col("row").alias("item"), F.col("id").alias("item_id"), "window",
        F.col("start").alias("item_start"), F.col("slots").alias("item_slots"),
    )
    place = F.struct("start", "slots", "item_start", "item_slots")
    grouped = found.join(known, "window").groupBy("row", "id", "item", "item_id").agg(F.collect_set(place).alias("places"))
    grouped = grouped.join(counts, F.col("item") == F.col("of")).select("row", "id", "item_id", "item_windows", "places")
    schema = "row long, doc_id long, item_id long, windows_found long, item_windows long, verbatim boolean"

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, own, item, size, places in zip(*(c.to_pylist() for c in batch.columns)):
                if best := occurrence([tuple(p.values()) for p in places], size):
                    rows.append((row, own, item, best[0], size, best[1]))
            yield record_batch(rows, schema)

    return grouped.mapInArrow(judged, schema)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains.

    Columns: ``doc_id, item_id, windows_found, item_windows, verbatim``.  ``benchmark`` has
    ``item_id`` and ``text``.  An item is contained when one place of the text has enough of
    its windows, with the same values or with values replaced consistently (``verbatim``
    false).  Items below five words are found by their exact words.  NULL texts match
    nothing; repeated rows count once.
    """
    return _matches(docs, benchmark).drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that contain no benchmark item."""
    own, key = free_name(docs, "own_id"), free_name(docs, "row_key")
    found = _matches(docs, benchmark).select(F.col("doc_id").alias(own), F.col("row").alias(key)).distinct()
    same = (_row_key("doc_id") == F.col(key)) & F.col("doc_id").cast("long").eqNullSafe(F.col(own))
    return docs.join(found, same, "left_anti")


def documents_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in the documents."""
    return contaminated(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
