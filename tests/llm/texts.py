"""Brute-force helpers and texts made up for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n long, node string, word string, key string"


def table(spark, rows, parts=3):
    """``doc_id, text`` rows as a documents table whose other columns clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, None, "s", 1, "x", "y", "z") for i, t in rows], SCHEMA).repartition(parts)


def prose(seed: int, words: int = 60) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(words)]


def groups(nodes, near) -> dict:
    """Smallest node reachable from every node over pairs for which ``near`` holds."""
    part = {n: n for n in nodes}

    def top(n):
        while part[n] != n:
            n = part[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = sorted((top(a), top(b)))
                part[y] = x
    return {n: top(n) for n in nodes}
