"""Units around posts, misspelled lines and hashtag bursts against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from math import log

from varejo import schemas
from varejo.operators import marketing
from varejo.operators import posts as P

DAY = dt.datetime(2020, 1, 1)


def posts(spark, rows):
    """Posts ``(id, created_at, text, hashtags)`` made up for the tests."""
    tags = lambda names: None if names is None else ([(n,) for n in names],)
    return spark.createDataFrame([(i, at, "pt", text, None, None, tags(names)) for i, at, text, names in rows], schemas.POST)


def test_units_around_posts_match_a_range_join(spark):
    pick = random.Random(1)
    sales = [
        (0, None, 0, pick.choice(["SOLAR", "Solar", "CABELOS", None]), pick.choice([None, DAY + dt.timedelta(hours=pick.randrange(900))]), pick.choice([None, -2, 5, 2**33]))
        for _ in range(300)
    ]
    matches = [(pick.choice(["solar", "cabelos", "novo"]), i, DAY + dt.timedelta(hours=pick.randrange(1200))) for i in range(60)]
    found = marketing.units_around_posts(spark.createDataFrame(sales, schemas.SALE), spark.createDataFrame(matches, "LINHA string, id long, created_at timestamp_ntz"), 3)

    def units(line, at, apart):
        return sum(q or 0 for *_, l, day, q in sales if l and day and l.lower() == line and (day.date() - at.date()).days in apart)

    want = {(l, i, at, units(l, at, range(-3, 0)), units(l, at, range(1, 4))) for l, i, at in matches}
    assert {tuple(r) for r in found.collect()} == want


def errors(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_posts_match_edit_distances(spark):
    pick = random.Random(2)
    lines = ["solar", "corpo e banho", "acessórios"]
    targets = {line: line.replace(" ", "") + "loja" for line in lines}

    def worn(word):
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "x", "ó", word[at] * 2]) + word[at + 1 :]
        return word

    texts = [" ".join([worn(pick.choice(list(targets.values()))), "Um", worn("solarloja").upper(), "z" * 400]) for _ in range(120)]
    texts += ["corpo e banhoLoja", "corpoebanholoja corpo e banholoja", None, ""]
    rows = [(i, DAY, t, None) for i, t in enumerate(texts)] * 2
    terms = P.terms_for(spark.createDataFrame([(x,) for x in lines], "LINHA string"), "LINHA", "Loja")
    found = {(r["LINHA"], r["id"]): (r["errors"], r["word"]) for r in marketing.misspelled_posts(posts(spark, rows), terms, "pt").collect()}
    want = {}
    for (line, target), (i, text) in itertools.product(targets.items(), enumerate(texts)):
        said = (text or "").lower().split()
        best = min(((errors(w, target), w) for w in said), default=(9, ""))
        if best[0] <= 2 and not set(f"{line}loja".split()) <= set(said):
            want[line, i] = best
    assert found == want and len(want) > 50


def test_rising_runs_are_the_cheapest_labelling():
    pick = random.Random(3)
    for _ in range(60):
        totals = [pick.randint(0, 30) for _ in range(8)]
        daily = [min(t, pick.choice([0, 0, 1, t // 2])) for t in totals]
        if not sum(daily):
            continue
        p = sum(daily) / sum(totals)
        q = 4 * p / (1 + 3 * p)

        def cost(labels):
            days = sum(-(r * log(s) if r else 0) - ((d - r) * log(1 - s) if d > r else 0) for r, d, s in zip(daily, totals, (q if up else p for up in labels)))
            return days + log(len(totals)) * sum(up and not before for up, before in zip(labels, (0, *labels)))

        runs = marketing.rising_runs(daily, totals)
        labels = [int(any(a <= day <= b for a, b, _ in runs)) for day in range(8)]
        assert cost(labels) - min(map(cost, itertools.product((0, 1), repeat=8))) < 1e-9
        assert [n for *_, n in runs] == [sum(daily[a : b + 1]) for a, b, _ in runs]


def test_planted_burst_is_found_and_flat_use_is_not(spark):
    rows = [(i, DAY + dt.timedelta(days=i % 40), None, ["Flat"] if i // 40 % 5 == 0 else None) for i in range(2000)]
    rows += [(9000 + i, DAY + dt.timedelta(days=10 + i % 3), None, ["VERÃO", "verão", None, ""]) for i in range(60)]
    found = marketing.hashtag_bursts(posts(spark, rows * 2)).collect()
    assert [tuple(r) for r in found] == [("verão", dt.date(2020, 1, 11), dt.date(2020, 1, 13), 60)]
    assert marketing.hashtag_bursts(posts(spark, [])).count() == 0
