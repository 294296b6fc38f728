"""Reports per store over the tables of a folder, each with its SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varejo.operators import stores
from varejo.sources import tables


def store_missing_months(
    spark: SparkSession, tables_dir: str, first_year: int = 2017, first_month: int = 1, last_year: int = 2020,
    last_month: int = 12,
) -> DataFrame:
    """Runs of months without any sale row of a store, which point to workbooks never delivered."""
    return stores.missing_months(
        tables.sales(spark, tables_dir), tables.workbook_stores(spark, tables_dir), (first_year, first_month),
        (last_year, last_month),
    )


# The period's months of every store, less those with a sale; consecutive ones form a run.
STORE_MISSING_MONTHS_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '2017-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) r(m)),
missing AS (
  SELECT ID_LOJA, m FROM (SELECT DISTINCT ID_LOJA FROM workbook_stores WHERE ID_LOJA IS NOT NULL), months
  EXCEPT
  SELECT ID_LOJA, CAST(date_trunc('month', DATA_VENDA) AS DATE) FROM vendas JOIN workbook_stores USING (source_file)),
runs AS (
  SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY ID_LOJA ORDER BY m) AS run FROM missing)
SELECT ID_LOJA, min(m) AS first_month, max(m) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM runs GROUP BY ID_LOJA, run
"""


def same_store_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's units against the year before, over only the stores that sold in both months."""
    return stores.same_store_growth(tables.sales(spark, tables_dir), tables.workbook_stores(spark, tables_dir))


SAME_STORE_GROWTH_SQL = """
WITH s AS (
  SELECT ID_LOJA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES, sum(QTD_VENDA) AS q
  FROM vendas JOIN workbook_stores USING (source_file)
  WHERE ID_LOJA IS NOT NULL AND DATA_VENDA IS NOT NULL GROUP BY ALL)
SELECT a.ANO, a.MES, count(*) AS stores, CAST(sum(a.q) AS BIGINT) AS units, CAST(sum(b.q) AS BIGINT) AS units_year_before,
       CAST(sum(a.q) AS DOUBLE) / nullif(CAST(sum(b.q) AS DOUBLE), 0) - 1 AS growth
FROM s a JOIN s b ON a.ID_LOJA = b.ID_LOJA AND a.MES = b.MES AND a.ANO = b.ANO + 1 GROUP BY a.ANO, a.MES
"""
