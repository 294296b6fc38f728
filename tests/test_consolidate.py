"""Unit summaries on the golden sales rows, quirks and invariants."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tests.conftest import rows_of
from varejo.operators import consolidate, ranking


def plain(df):
    return [tuple(r) for r in df.collect()]


def test_row_count(spark):
    assert plain(consolidate.row_count(fixtures.sales(spark))) == [(9,)]


def test_year_month_in_key_order(spark):
    got = plain(consolidate.units_by_month(fixtures.sales(spark)))
    assert got == [(None, None, 4), (2018, 12, 40), (2019, 11, 7), (2019, 12, 25)]


def test_brand_line_largest_first(spark):
    got = plain(consolidate.units_by_brand_line(fixtures.sales(spark)))
    assert got == [
        ("ALFA", "PERFUMARIA", 57),
        ("ALFA", "CABELOS", 12),
        ("BETA", "CABELOS", 5),
        (None, "PERFUMARIA", 4),
        ("BETA", "PERFUMARIA", -2),
        ("BETA", "SOLAR", None),
    ]


def test_brand_month(spark):
    got = plain(consolidate.units_by_brand_month(fixtures.sales(spark)))
    assert got == [
        (None, None, None, 4),
        ("ALFA", 2018, 12, 40),
        ("ALFA", 2019, 11, 7),
        ("ALFA", 2019, 12, 22),
        ("BETA", 2019, 12, 3),
    ]


def test_line_month(spark):
    got = plain(consolidate.units_by_line_month(fixtures.sales(spark)))
    assert got == [
        ("CABELOS", 2019, 12, 17),
        ("PERFUMARIA", None, None, 4),
        ("PERFUMARIA", 2018, 12, 40),
        ("PERFUMARIA", 2019, 11, 7),
        ("PERFUMARIA", 2019, 12, 8),
        ("SOLAR", 2019, 12, None),
    ]


def test_top_line_of_month(spark):
    summary = consolidate.units_by_line_month(fixtures.sales(spark), sort=False)
    assert plain(ranking.top_of_month(summary, 2019, 12)) == [("CABELOS", 2019, 12, 17)]


def test_empty_month_has_no_top_line(spark):
    summary = consolidate.units_by_line_month(fixtures.sales(spark), sort=False)
    top = ranking.top_of_month(summary, 2030, 1)
    assert top.count() == 0
    assert top.columns == ["LINHA", "ANO", "MES", "QTD_VENDA"]


def test_ties_go_to_the_smallest_name(spark):
    rows = [(1, "A", 1, "SOLAR", "2019-12-01 00:00:00", 5), (1, "A", 2, "CABELOS", "2019-12-02 00:00:00", 5)]
    summary = consolidate.units_by_line_month(fixtures.sales(spark, rows), sort=False)
    assert plain(ranking.top_of_month(summary, 2019, 12))[0][0] == "CABELOS"


def test_null_line_winning_gives_no_row(spark):
    rows = [(1, "A", 1, None, "2019-12-01 00:00:00", 50), (1, "A", 2, "CABELOS", "2019-12-02 00:00:00", 5)]
    summary = consolidate.units_by_line_month(fixtures.sales(spark, rows), sort=False)
    assert ranking.top_of_month(summary, 2019, 12).count() == 0


def test_collation_merges_case_accent_and_trailing_space(spark):
    base = "2019-12-01 00:00:00"
    rows = [
        (1, "M", 1, "Loção", base, 1),
        (1, "M", 1, "LOÇÃO", base, 2),
        (1, "M", 1, "locao", base, 4),
        (1, "M", 1, "Loção ", base, 8),
        (1, "M", 1, "Loc\u0327a\u0303o", base, 16),  # decomposed accents
        (1, "M", 1, " Loção", base, 32),
    ]
    sales = fixtures.sales(spark, rows)
    exact = consolidate.units_by_line_month(sales, sort=False)
    assert exact.count() == 6
    merged = plain(consolidate.units_by_collated(sales, ("LINHA", "ANO", "MES"), ("LINHA",)))
    assert sorted(merged, key=lambda r: r[3]) == [("LOÇÃO", 2019, 12, 31), (" Loção", 2019, 12, 32)]


def test_totals_beyond_32_bits_are_kept(spark):
    rows = [(1, "A", 1, "X", "2019-12-01 00:00:00", 2147483647), (1, "A", 1, "X", "2019-12-02 00:00:00", 1)]
    summary = consolidate.units_by_line_month(fixtures.sales(spark, rows), sort=False)
    assert plain(summary) == [("X", 2019, 12, 2147483648)]
    assert plain(consolidate.int_overflow(summary)) == [("X", 2019, 12, 2147483648)]


def test_month_filter_bounds(spark):
    rows = [
        (1, "A", 1, "X", "2019-12-01 00:00:00", 1),
        (1, "A", 1, "X", "2019-12-31 23:59:59", 2),
        (1, "A", 1, "X", "2019-11-30 23:59:59", 4),
        (1, "A", 1, "X", "2020-01-01 00:00:00", 8),
        (1, "A", 1, "X", None, 16),
    ]
    got = consolidate.month_rows(fixtures.sales(spark, rows), 2019, 12)
    assert sorted(r.QTD_VENDA for r in got.collect()) == [1, 2]


def test_all_summaries_split_by_grouping_id(spark):
    sales = fixtures.sales(spark)
    stacked = consolidate.all_summaries(sales)
    for name in consolidate.SUMMARY_KEYS:
        one = consolidate.split_summary(stacked, name)
        assert sorted(plain(one), key=repr) == sorted(plain(consolidate.summary(sales, name, False)), key=repr)


def test_reconciliation_agrees(spark):
    got = {r.summary: r for r in consolidate.reconciliation(fixtures.sales(spark)).collect()}
    assert got["facts"].groups == 9 and got["facts"].total == 76
    assert all(r.matches_facts for r in got.values())
    assert got["line_month"].groups == 6


def test_invariants_on_odd_tables(spark, odd):
    from varejo.sources import tables

    sales = tables.sales(spark, odd)
    totals = {
        name: consolidate.summary(sales, name, False).agg(F.sum("QTD_VENDA")).first()[0]
        for name in consolidate.SUMMARY_KEYS
    }
    assert len(set(totals.values())) == 1
    ym = consolidate.units_by_month(sales, False)
    for name in ("brand_month", "line_month"):
        regrouped = consolidate.summary(sales, name, False).groupBy("ANO", "MES").agg(F.sum("QTD_VENDA").alias("QTD_VENDA"))
        assert sorted(plain(regrouped), key=repr) == sorted(plain(ym), key=repr)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_month_keys_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = plain(consolidate.units_by_month(fixtures.sales(spark)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(None, None, 4), (2018, 12, 40), (2019, 11, 7), (2019, 12, 25)]


def test_result_does_not_depend_on_partitioning(spark, odd):
    from varejo.sources import tables

    sales = tables.sales(spark, odd)
    one = consolidate.units_by_brand_month(sales.repartition(1), sort=False)
    many = consolidate.units_by_brand_month(sales.repartition(13), sort=False)
    assert sorted(plain(one), key=repr) == sorted(plain(many), key=repr)


def test_month_over_month_skips_gaps(spark):
    rows = [
        (1, "A", 1, "X", "2019-11-10 00:00:00", 5),
        (1, "A", 1, "X", "2019-12-10 00:00:00", 7),
        (1, "A", 1, "X", "2020-02-10 00:00:00", 9),
        (1, "A", 1, "X", "2020-01-10 00:00:00", None),
    ]
    summary = consolidate.units_by_line_month(fixtures.sales(spark, rows), sort=False)
    got = sorted(plain(ranking.month_over_month(summary)), key=lambda r: (r[1], r[2]))
    assert got == [
        ("X", 2019, 11, 5, None, None),
        ("X", 2019, 12, 7, 5, 2),
        ("X", 2020, 1, None, 7, None),
        ("X", 2020, 2, 9, None, None),
    ]


def test_brand_rank_competition_order(spark):
    d = "2019-12-01 00:00:00"
    rows = [(1, "A", 1, "X", d, 5), (1, "B", 1, "X", d, 5), (1, "C", 1, "X", d, 3), (1, "D", 1, "X", d, None), (1, "E", 1, "X", d, None)]
    summary = consolidate.units_by(fixtures.sales(spark, rows), ("LINHA", "ANO", "MES", "MARCA"))
    got = {r.MARCA: r.position for r in ranking.rank_within(summary, ["LINHA", "ANO", "MES"]).collect()}
    assert got == {"A": 1, "B": 1, "C": 3, "D": 4, "E": 4}


def test_deciding_rows_equal_trying_every_row(spark):
    months = [f"2020-{m:02d}-0{d} 00:00:00" for m in range(1, 7) for d in (1, 2)] + [None]
    draw = random.Random(7)
    rows = [
        (1, "A", 1, draw.choice(["X", "Y", "Z", None]), draw.choice(months), draw.choice([None, -2, 0, 1, 1, 2, 5]))
        for _ in range(60)
    ] + [(1, "A", 1, "X", "2021-01-01 00:00:00", 3)]

    def winner(month_rows):
        totals = {}
        for r in month_rows:
            totals.setdefault(r[3], []).extend([] if r[5] is None else [r[5]])
        order = [((not q, -sum(q)), (line is None, line or ""), line) for line, q in totals.items()]
        return min(order)[2] if order else None

    want = set()
    for month in {r[4][:7] for r in rows if r[4]}:
        own = [r for r in rows if r[4] and r[4][:7] == month]
        top = winner(own)
        if top is not None:
            deciding = [r[5] for i, r in enumerate(own) if winner(own[:i] + own[i + 1 :]) != top]
            largest = max((q for q in deciding if q is not None), default=None)
            want.add((int(month[:4]), int(month[5:]), top, len(deciding), largest))
    assert set(rows_of(ranking.deciding_rows(fixtures.sales(spark, rows)))) == want
