"""MinHash near duplicates against the comparison of all pairs."""

from __future__ import annotations

import random
import re

from tests.llm.texts import groups, prose, table
from varejo.llm import minhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(width))))


def expected(rows, width=2):
    sets = {i: shingles(t, width) for i, t in rows}
    near = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    return {i: (len(sets[i]), g, g == i) for i, g in groups(sets, near).items()}


def result(docs, **how):
    return {r["doc_id"]: tuple(r)[1:] for r in minhash.near_duplicates(docs, **how).collect()}


def edited(seed, base, changes):
    pick, words = random.Random(seed), list(base)
    for at in pick.sample(range(len(words)), changes):
        words[at] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_chains_of_edited_copies_match_all_pairs(spark):
    bases = [prose(b, 80) for b in range(6)]
    rows = [(7 * b + k, edited(100 * b + k, bases[b], k)) for b in range(6) for k in range(7)]
    rows += [(100 + k, " ".join(prose(50)[k : k + 90])) for k in range(8)]
    assert result(table(spark, rows), shingle=2) == expected(rows)
    assert result(table(spark, rows), shingle=5) == expected(rows, 5)


def test_a_crowded_bucket_is_compared_in_blocks(spark, monkeypatch):
    """Copies around the threshold: many share buckets, and only some pairs are linked."""
    monkeypatch.setattr(minhash, "BLOCK", 7)
    base = prose(1, 120)
    rows = [(i, edited(i, base, 3 + i % 12)) for i in range(60)]
    assert result(table(spark, rows), shingle=2) == expected(rows)


def test_open_pairs_of_a_bucket_are_all_found(spark, monkeypatch):
    """Straight to the block comparison: every link between groups comes out once."""
    monkeypatch.setattr(minhash, "BLOCK", 5)
    base = prose(2, 100)
    rows = [(i, edited(i, base, 1 + i % 9)) for i in range(24)]
    docs = table(spark, rows).select("doc_id", "text")
    signed = docs.selectExpr("doc_id", "xxhash64(doc_id, text) row_key", "cast(text as binary) content")
    nodes = signed.mapInArrow(lambda b: minhash._signed(b, 2), minhash._SIGNED)
    members = nodes.selectExpr("1L key", "node", "node part")
    verify = minhash._Links(docs, nodes, 2, 80)
    alone = verify.alone(nodes.select("node"))
    found = verify.confirmed(minhash._open_links(members, alone, verify, best=False)).count()
    sets = [shingles(t) for _, t in rows]
    want = sum(100 * len(a & b) >= 80 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert found == want > 0


def test_odd_rows(spark):
    text = " ".join(prose(3))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, text), (8, text.upper()), (9, "É x"), (10, "é x")]
    rows += [(11, " ".join(prose(4, 30_000)))]
    found = result(table(spark, [*rows, (None, text), (7, text)]))
    assert found.pop(None) == (len(shingles(text, 5)), 7, False)
    assert found == expected(rows, 5)


def test_rows_without_any_id_and_empty_tables(spark):
    docs = table(spark, [(None, "a b c"), (None, "a b c"), (None, None)])
    assert [tuple(r) for r in minhash.near_duplicates(docs, 2).orderBy("n_shingles").collect()] == [
        (None, 0, None, False), (None, 2, None, False), (None, 2, None, False),
    ]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_batches_prune_only_unlikely_pairs():
    for seen, least in minhash.needed_matches(80):
        assert 0 < least < 0.8 * seen
    strict = dict(minhash.needed_matches(80, 0.05))
    assert all(strict[seen] > least for seen, least in minhash.needed_matches(80))
