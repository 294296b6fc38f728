"""Spelling groups against the comparison of all pairs of words."""

from __future__ import annotations

import random

from tests.llm.texts import table
from varejo.llm import spelling


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        found = [w for w in counts if near(word, w)]
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        rows[word] = (n, len(found))

    def root(word):
        while forms[word]:
            word = forms[word]
        return word

    return {w: (forms[w], root(w), n, k, counts.get(forms[w])) for w, (n, k) in rows.items()}


def result(words):
    return {r["word"]: tuple(r)[1:] for r in spelling.spelling_groups(words).collect()}


def random_words(seed, number, letters="abé", low=5, high=9):
    pick = random.Random(seed)
    words = {"".join(pick.choice(letters) for _ in range(pick.randint(low, high))) for _ in range(number)}
    return {w: pick.choice([3, 3, 4, 9, 20, 50, 200, 10**10]) for w in words}


def test_dense_vocabulary_matches_all_pairs(spark):
    """Few letters give runs, repeated halves and long chains of forms."""
    counts = random_words(1, 500)
    assert result(spark.createDataFrame(list(counts.items()), "word string, n long")) == expected(counts)


def test_halves_that_many_words_share_are_searched_in_every_bucket(spark):
    counts = random_words(2, 300, "abcd")
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: r["n_near"] for r in spelling.near_words(words, bucket=4).collect()}
    assert found == {w: row[3] for w, row in expected(counts).items() if row[3]}


def test_words_of_odd_texts(spark):
    rows = [(1, "Maçãs maçãs MAÇãs"), (2, None), (3, ""), (None, "Maçãs, maçãśx 日本 straße straße5straße"), (2, "ab " * 40_000), (2, "naïvely×÷ naïvely×÷ naïvely×÷")]
    found = {r["word"]: r["n"] for r in spelling.vocabulary(table(spark, rows)).collect()}
    assert found == {"maçãs": 4, "straße": 3, "naïvely×÷": 3}


def test_empty_vocabulary(spark):
    assert result(spelling.vocabulary(table(spark, [(1, None)]))) == {}
