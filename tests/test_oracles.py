"""Every report with a SQL statement agrees with DuckDB running that statement.

Run over the odd-rows tables (NULLs, repeated rows and repeated keys) and the
smallest scale.
"""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import duck, norm, rows_of
from varejo.plans import sales as sales_plans


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    import os

    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


ORDERED = [
    (sales_plans.sales_by_month, sales_plans.SALES_BY_MONTH_SQL),
    (sales_plans.sales_by_brand_line, sales_plans.SALES_BY_BRAND_LINE_SQL),
    (sales_plans.sales_by_brand_month, sales_plans.SALES_BY_BRAND_MONTH_SQL),
    (sales_plans.sales_by_line_month, sales_plans.SALES_BY_LINE_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_summary_order(spark, odd, query, sql):
    """Stored order: keys ascending with NULLs first, or units descending with NULLs last."""
    got = rows_of(query(spark, odd))
    want = [tuple(norm(x) for x in r) for r in duck(odd).execute(sql).fetchall()]
    assert got == want


def test_load_months_are_utc_in_any_session_zone(spark, odd):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = Counter(rows_of(sales_plans.history_changes_by_load_month(spark, odd)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = Counter(
        tuple(norm(x) for x in r) for r in duck(odd).execute(sales_plans.HISTORY_CHANGES_BY_LOAD_MONTH_SQL).fetchall()
    )
    assert got == want
