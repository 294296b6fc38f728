"""Sketches, samples, identities and forecasts checked against exact answers."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from tests import fixtures
from varejo.operators import consolidate, forecast, identity
from varejo.sources import tables


def _fold(name: str) -> str:
    text = unicodedata.normalize("NFD", name.rstrip(" "))
    return "".join(c for c in text if unicodedata.category(c) != "Mn").casefold()


def test_identity_matches_union_find(spark):
    d = "2019-12-01 00:00:00"
    rows = [
        (1, "CÉU ANIL", 1, "X", d, 1),
        (None, "Céu Anil ", 1, "X", d, 1),
        (2, "CEU ANIL", 1, "X", d, 1),
        (2, "MAR", 1, "X", d, 1),
        (3, "SOL", 1, "X", d, 1),
        (None, "LUA", 1, "X", d, 1),
        (4, None, 1, "X", d, 1),
        (5, " SOL", 1, "X", d, 1),
    ]
    sales = fixtures.sales(spark, rows)
    got = {r.MARCA: r.brand_key for r in identity.resolve(sales).collect()}

    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for i, m, *_ in rows:
        if m is not None:
            find(("n", _fold(m)))
        if i is not None and m is not None:
            parent[find(("i", i))] = find(("n", _fold(m)))
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    want = {}
    for i, m, *_ in rows:
        if m is None:
            continue
        ids = [n[1] for n in comps[find(("n", _fold(m)))] if n[0] == "i"]
        want[m] = min(ids) if ids else None
    assert got == want
    assert got["LUA"] is None and got["MAR"] == 1 and got[" SOL"] == 5


def test_forecast_matches_direct_computation(spark):
    import statistics

    rows = []
    for year in (2018, 2019):
        for month in range(1, 13):
            rows.append((1, "A", 1, "X", f"{year}-{month:02d}-10 00:00:00", 10 * month + (year - 2018) * 5))
    rows.append((1, "A", 2, "Y", "2019-11-10 00:00:00", 7))
    rows.append((1, "A", 2, "Y", "2019-12-10 00:00:00", 9))
    rows.append((1, "A", 3, "Z", "2017-01-10 00:00:00", 3))
    summary = consolidate.units_by_line_month(fixtures.sales(spark, rows), sort=False)
    got = {r.LINHA: r for r in forecast.next_month_forecast(summary).collect()}
    assert (got["X"].ANO, got["X"].MES) == (2020, 1)
    assert math.isclose(got["X"].forecast, statistics.median(10 * m + 5 for m in range(1, 13)))
    assert got["X"].history_months == 12 and got["X"].method == "median_12_months"
    assert got["Y"].forecast == 8 and got["Y"].history_months == 2
    # No total in the last twelve months: no forecast value.
    assert got["Z"].forecast is None and got["Z"].method is None


def test_forecast_beats_last_month_on_held_out_months(spark, sf001):
    """Held-out accuracy: forecast each month of 2020 from the months before it."""
    from pyspark.sql import functions as F

    sales = tables.sales(spark, sf001)
    summary = consolidate.units_by_line_month(sales, sort=False).where(
        F.col("LINHA").isNotNull() & F.col("ANO").isNotNull()
    ).checkpoint()
    ours, naive = [], []
    for month in range(1, 13):
        idx = 2020 * 12 + month - 1
        position = F.col("ANO") * 12 + F.col("MES") - 1
        fc = forecast.next_month_forecast(summary.where(position < idx)).select("LINHA", "forecast")
        actual = summary.where(position == idx).select("LINHA", F.col("QTD_VENDA").alias("actual"))
        last = summary.where(position == idx - 1).select("LINHA", F.col("QTD_VENDA").alias("last"))
        for r in fc.join(actual, "LINHA").join(last, "LINHA").collect():
            if r.forecast is None or abs(r.actual) > 10**8:
                continue  # a single 32-bit-limit bulk row is not forecastable
            scale = max(abs(r.actual), 1)
            ours.append(abs(r.forecast - r.actual) / scale)
            naive.append(abs(r.last - r.actual) / scale)
    assert len(ours) > 50
    assert sum(ours) / len(ours) < sum(naive) / len(naive)


def test_identity_on_odd_tables_matches_union_find(spark, odd):
    sales = tables.sales(spark, odd)
    got = {r.MARCA: r.brand_key for r in identity.resolve(sales).collect()}
    pairs = sales.select("ID_MARCA", "MARCA").distinct().collect()
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for i, m in pairs:
        if m is not None:
            find(("n", _fold(m)))
        if i is not None:
            find(("i", i))
        if i is not None and m is not None:
            a, b = find(("i", i)), find(("n", _fold(m)))
            if a != b:
                parent[a] = b
    ids = defaultdict(list)
    for node in list(parent):
        if node[0] == "i":
            ids[find(node)].append(node[1])
    want = {}
    for _, m in pairs:
        if m is not None:
            members = ids[find(("n", _fold(m)))]
            want[m] = min(members) if members else None
    assert got == want
