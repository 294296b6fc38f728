"""Groups of spelling variants: words one letter apart, led by the most frequent.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
That letter lies in one half of the word and leaves the other half as it is.  So:

1. words are counted over the whole corpus;
2. every word enters the index twice, under its length and each of its halves, and looks for
   words of its own length, one shorter and one longer, under the halves those would have.
   Index entries and searches of the same halves meet in buckets of bounded size;
3. a bucket's words form one delimited text with an FM-index.  A search matches the shared
   half exactly, then extends across the other half allowing one error, as intervals of
   suffix ranks.  The index reads backwards; entering words as written and reversed gives
   both directions;
4. every word keeps the number of its near words and the most frequent of them, its form, if
   that is frequent enough.  Forms are followed to the last by doubling steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.common import documents, stored
from varejo.operators.joins import small_side

LETTERS = 5
OCCURRENCES = 3
# Index entries of one bucket.
BUCKET = 8192

_HELD_WORDS = 1 << 18
_FIRST_ACCENTED = 0xC0


def _letters_only() -> bytes:
    """Latin-1 bytes with A-Z lower-cased and everything but letters as white space."""
    table = bytearray(b" " * 256)
    for small in range(ord("a"), ord("z") + 1):
        table[small] = table[small - 32] = small
    table[_FIRST_ACCENTED:] = range(_FIRST_ACCENTED, 256)
    return bytes(table)


_TABLE = _letters_only()


def words_of(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, only A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_TABLE).split()


def _counted(batches: Iterator[pa.RecordBatch], letters: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        kept = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= letters}
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            if len(counts) > _HELD_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def vocabulary(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word, n`` of all words with enough letters and occurrences; NULL texts have none."""
    rows = docs.select("text").mapInArrow(lambda batches: _counted(batches, letters), "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


class WordIndex:
    """FM-index over distinct words, given sorted, as one text with a delimiter around each."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        self.letters, codes = np.unique(text, return_inverse=True)
        order = _suffix_order(codes)
        before = codes[order - 1]
        sums = np.zeros((len(self.letters), len(text) + 1), np.int32)
        for code in range(len(self.letters)):
            np.cumsum(before == code, out=sums[code, 1:])
        sums += np.searchsorted(np.sort(codes), np.arange(len(self.letters)))[:, None].astype(np.int32)
        self.width, self.ranks = len(text) + 1, sums.ravel()
        starts = np.flatnonzero(codes[:-1] == 0)
        self.word_at = np.searchsorted(starts, order[: len(starts) + 1])

    def code(self, letters: np.ndarray) -> np.ndarray:
        """Numbers of letters; -1 for those that no word has."""
        table = np.full(256, -1)
        table[self.letters] = np.arange(len(self.letters))
        return table[letters]

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranks after putting a letter in front; an unknown letter leaves none."""
        row = np.maximum(code, 0) * self.width
        low, high = self.ranks[row + low], self.ranks[row + high]
        return low, np.where(code < 0, low, high)


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length."""
    ranks, width = codes.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(ranks), np.int64)
        ahead[:-width] = ranks[width:] + 1
        keys = ranks * (len(ranks) + 2) + ahead
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate(([0], np.cumsum(keys[order][1:] != keys[order][:-1])))
        ranks = np.empty_like(ranks)
        ranks[order] = steps
        width *= 2
        if steps[-1] == len(steps) - 1 or width >= len(ranks):
            return order


def one_error(index: WordIndex, words: list[bytes], exact: np.ndarray, change: int) -> tuple[np.ndarray, np.ndarray]:
    """``(search, word)`` numbers of all index words one error away from searched words.

    The last ``exact`` letters of a found word equal those of the searched one.  ``change``
    is its length minus that of the searched word: 0 replaces a letter, 1 inserts one and -1
    deletes one.  Of equal letters in a row, the first is inserted or deleted, so every pair
    is found once.
    """
    sizes = np.array([len(w) for w in words])
    letters = np.zeros((len(words), int(sizes.max()) + 2), np.uint8)
    for i, word in enumerate(words):
        letters[i, : len(word)] = np.frombuffer(word[::-1], np.uint8)
    codes = np.where(letters > 0, index.code(letters), -2)
    alphabet = np.arange(1, len(index.letters))

    def branch(searches, low, high, other):
        """Every letter but ``other`` in front."""
        low, high = index.extend(np.repeat(low, len(alphabet)), np.repeat(high, len(alphabet)), np.tile(alphabet, len(low)))
        kept = (low < high) & (np.tile(alphabet, len(searches)) != np.repeat(other, len(alphabet)))
        return np.repeat(searches, len(alphabet))[kept], low[kept], high[kept]

    searches = np.arange(len(words))
    none = np.empty(0, np.int64)
    start = index.extend(np.zeros(len(words), np.int64), np.full(len(words), index.width - 1), np.zeros(len(words), np.int64))
    right, wrong, found = (searches, *start), (none, none, none), []
    for at in range(letters.shape[1] - 1):
        searches, low, high = right
        own, ahead = codes[searches, at], codes[searches, at + 1]
        may = (at >= exact[searches]) & (at < sizes[searches] + (change > 0))
        late = (none, none, none)
        if change > 0:
            wrong = _joined(wrong, branch(searches[may], low[may], high[may], own[may]))
        elif change < 0:
            may &= own != ahead
            late = searches[may], low[may], high[may]
        else:
            late = branch(searches[may], low[may], high[may], own[may])
        ended = sizes[wrong[0]] == at
        low, high = index.extend(wrong[1][ended], wrong[2][ended], np.zeros(ended.sum(), np.int64))
        whole = low < high
        found.append((wrong[0][ended][whole], index.word_at[low[whole]]))
        wrong = _advanced(index, codes, at, wrong)
        right = _advanced(index, codes, at, right)
        wrong = _joined(wrong, late)
    return tuple(np.concatenate(part) for part in zip(*found))


def _joined(a: tuple, b: tuple) -> tuple:
    return tuple(np.concatenate(pair) for pair in zip(a, b))


def _advanced(index: WordIndex, codes: np.ndarray, at: int, states: tuple) -> tuple:
    """The states with the searched word's next letter in front."""
    searches, low, high = states
    low, high = index.extend(low, high, codes[searches, at])
    kept = low < high
    return searches[kept], low[kept], high[kept]


_NEAR = "word string, n_near long, best struct<less:long,form:string>"
_NEAR_ARROW = pa.schema([
    ("word", pa.string()), ("n_near", pa.int64()), ("best", pa.struct([("less", pa.int64()), ("form", pa.string())])),
])


def _near_in_bucket(entries: pa.Table, searches: pa.Table) -> pa.Table:
    """Number of near words, and the most frequent one, of every search that finds any."""
    results = []
    for turned in (False, True):
        own = entries.filter(pc.equal(entries["turned"], turned))
        turn = -1 if turned else 1
        known = sorted((w.encode("latin-1")[::turn], n) for w, n in zip(own["word"].to_pylist(), own["n"].to_pylist()))
        if not known:
            continue
        index = WordIndex([w for w, _ in known])
        counts = np.array([n for _, n in known])
        plain = [w[::turn] for w, _ in known]
        place = np.empty(len(known), np.int64)  # in code-point order
        place[sorted(range(len(known)), key=plain.__getitem__)] = np.arange(len(known))
        for change in (-1, 0, 1):
            wanted = searches.filter((pc.field("turned") == turned) & (pc.field("change") == change))
            if not wanted.num_rows:
                continue
            words = [w.encode("latin-1")[::turn] for w in wanted["word"].to_pylist()]
            lengths = np.array([len(w) for w in words]) + change
            exact = lengths // 2 if turned else lengths - lengths // 2
            i, j = one_error(index, words, exact, change)
            if turned and change:  # found in the other direction too when both halves are shared
                rest = lengths - exact
                once = [words[a][: rest[a]] != known[b][0][: rest[a]] for a, b in zip(i, j)]
                i, j = i[once], j[once]
            order = np.lexsort((place[j], -counts[j], i))
            i, j = i[order], j[order]
            found, first, near = np.unique(i, return_index=True, return_counts=True)
            best = [{"less": -int(counts[b]), "form": plain[b].decode("latin-1")} for b in j[first]]
            results.append(pa.Table.from_arrays([wanted["word"].take(pa.array(found)), pa.array(near), pa.array(best, _NEAR_ARROW.field("best").type)], schema=_NEAR_ARROW))
    return pa.concat_tables(results) if results else _NEAR_ARROW.empty_table()


def near_words(words: DataFrame, letters: int = LETTERS, bucket: int = BUCKET) -> DataFrame:
    """``word, n_near, best`` of all words of ``word, n`` that have near words in it.

    ``best`` has the most frequent near word as ``form``, the first in code-point order of
    equally frequent ones, and its count, negated, as ``less``.
    """
    size = F.length("word")
    first = F.expr("cast(length div 2 as int)")
    shared = F.when(F.col("turned"), F.left("word", first)).otherwise(F.right("word", F.col("length") - first))
    both = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"))
    key = F.xxhash64("turned", "length", shared).alias("half")
    entries = both.withColumn("length", size).select("word", "n", "turned", key)
    changes = F.explode(F.array(*[F.lit(c) for c in (-1, 0, 1)])).alias("change")
    searches = both.select("word", "turned", changes).withColumn("length", size + F.col("change"))
    searches = searches.where(F.col("length") >= letters).select("word", "turned", "change", key)

    # Halves that very many words share are spread over several buckets, and searched in each.
    parts = F.ceil(F.col("count") / bucket).cast("int").alias("parts")
    crowded = small_side(entries.groupBy("half").count().where(F.col("count") > bucket).select("half", parts))
    parts = F.coalesce("parts", F.lit(1))
    entries = entries.join(crowded, "half", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    searches = searches.join(crowded, "half", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    buckets = words.count() * 2 // bucket + 1
    place = F.pmod(F.xxhash64("half", "part"), F.lit(buckets)).alias("bucket")
    entries = entries.select(place, "word", "n", "turned").toDF("bucket", "word", "n", "turned").groupBy("bucket")
    searches = searches.select(place, "word", "turned", "change").groupBy("bucket")
    found = entries.cogroup(searches).applyInArrow(_near_in_bucket, _NEAR)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: every word's last form, by doubling the steps taken at once."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-steps")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-steps")
        steps = further.drop("next")
        if further.where("next IS NOT NULL").isEmpty():
            return steps


def spelling_groups(words: DataFrame, times: int = 2, letters: int = LETTERS) -> DataFrame:
    """One row per word of ``word, n``: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word, if it occurs at least ``times`` as often as the
    word itself, else NULL.  ``root`` is the end of the chain of forms, the word itself where
    it has none.  An empty vocabulary gives no rows.
    """
    words = stored(words, "spelling-words")
    near = near_words(words, letters).select(F.col("word").alias("own"), "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    rows = words.join(near, F.col("word") == F.col("own"), "left")
    led = F.col("form_n") >= F.col("n") * times
    rows = stored(rows.select(
        "word", F.when(led, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("form_n")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def documents_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling groups of all words of the documents."""
    return spelling_groups(vocabulary(documents(spark, tables_dir)))
