"""Missing deliveries and growth over comparable stores, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.conftest import rows_of
from varejo import schemas
from varejo.operators import stores

LISTED = [("a1", 1), ("a2", 1), ("b", 2), ("c", 3), ("gone", None)]


def _sales(spark, rows):
    loaded = dt.datetime(2020, 1, 2, tzinfo=dt.timezone.utc)
    full = [(1, "M", 1, "L", at and dt.datetime.fromisoformat(at), units, file, loaded) for file, at, units in rows]
    return spark.createDataFrame(full, schemas.FACT)


def test_missing_months_are_unbroken_runs_within_the_period(spark):
    sales = _sales(spark, [
        ("a1", "2019-11-30T23:59:59", 5), ("a1", "2019-12-01", None), ("a2", "2020-02-10", 1), ("a2", "2020-02-10", 1),
        ("b", "2019-10-31", 1), ("b", "2020-05-01", 1), ("b", None, 1), ("unlisted", "2019-11-01", 1), ("gone", "2019-11-01", 1),
    ])
    found = stores.missing_months(sales, spark.createDataFrame(LISTED, schemas.WORKBOOK_STORE), (2019, 11), (2020, 4))
    day = dt.date
    assert sorted(rows_of(found)) == [
        (1, day(2020, 1, 1), day(2020, 1, 1), 1), (1, day(2020, 3, 1), day(2020, 4, 1), 2),
        (2, day(2019, 11, 1), day(2020, 4, 1), 6), (3, day(2019, 11, 1), day(2020, 4, 1), 6),
    ]


def test_growth_counts_only_stores_with_sales_in_both_years(spark):
    sales = _sales(spark, [
        ("a1", "2019-03-01", 10), ("a2", "2020-03-05", 15), ("b", "2020-03-01", 900), ("b", "2019-04-01", None),
        ("b", "2020-04-01", 3), ("c", "2019-05-01", 0), ("c", "2020-05-01", 4), ("c", "2018-04-01", 1), (None, "2019-03-01", 7),
    ])
    found = stores.same_store_growth(sales.fillna("none", ["source_file"]), spark.createDataFrame(LISTED, schemas.WORKBOOK_STORE))
    assert sorted(rows_of(found)) == [(2020, 3, 1, 15, 10, 0.5), (2020, 4, 1, 3, None, None), (2020, 5, 1, 4, 0, None)]
