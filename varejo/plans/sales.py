"""Read-only sales reports over a tables folder.

Each function takes a Spark session and the folder holding the tables, and
returns a lazy DataFrame.  Where a report can be stated in SQL, the SQL is kept
beside it as a constant (DuckDB dialect, over views named like the tables) so
tests can compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.operators import consolidate, quality, ranking
from varejo.functions.text import search_term
from varejo.sources import tables

# Defaults of the daily jobs: the period whose best line is searched for, the
# store word joined to the line in the search term, and the post language.
DEFAULT_YEAR, DEFAULT_MONTH = 2019, 12
DEFAULT_SUFFIX, DEFAULT_SEPARATOR, DEFAULT_LANG, DEFAULT_LIMIT = "Loja", "", "pt", 50


def sales_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of fact rows, repeats and rows with NULLs included."""
    return consolidate.row_count(tables.sales(spark, tables_dir))


SALES_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM vendas"


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per calendar year and month, by the keys, NULLs first."""
    return consolidate.units_by_month(tables.sales(spark, tables_dir))


SALES_BY_MONTH_SQL = """
SELECT CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
       CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM vendas GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def sales_by_brand_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per brand and line, largest first."""
    return consolidate.units_by_brand_line(tables.sales(spark, tables_dir))


SALES_BY_BRAND_LINE_SQL = """
SELECT MARCA, LINHA, CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM vendas GROUP BY 1, 2 ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST
"""


def sales_by_brand_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per brand, year and month."""
    return consolidate.units_by_brand_month(tables.sales(spark, tables_dir))


SALES_BY_BRAND_MONTH_SQL = """
SELECT MARCA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
       CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM vendas GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""


def sales_by_line_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per line, year and month; the summary the post collection reads."""
    return consolidate.units_by_line_month(tables.sales(spark, tables_dir))


SALES_BY_LINE_MONTH_SQL = """
SELECT LINHA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
       CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM vendas GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""

# Collated comparison in DuckDB: canonical composition, accents stripped, lower
# case, trailing spaces removed.
DUCK_NAME_KEY = "lower(strip_accents(rtrim(nfc_normalize({c}), ' ')))"


def sales_by_line_month_collated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per line, year and month, merging line-name variants."""
    sales = tables.sales(spark, tables_dir)
    result = consolidate.units_by_collated(sales, ("LINHA", "ANO", "MES"), ("LINHA",))
    return consolidate.ordered(result, "line_month")


SALES_BY_LINE_MONTH_COLLATED_SQL = f"""
SELECT min(LINHA) AS LINHA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO,
       CAST(month(DATA_VENDA) AS INTEGER) AS MES, CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM vendas GROUP BY {DUCK_NAME_KEY.format(c="LINHA")}, 2, 3
"""


def sales_by_brand_line_collated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per brand and line, merging brand-name and line-name variants."""
    sales = tables.sales(spark, tables_dir)
    result = consolidate.units_by_collated(sales, ("MARCA", "LINHA"), ("MARCA", "LINHA"))
    return consolidate.ordered(result, "brand_line")


SALES_BY_BRAND_LINE_COLLATED_SQL = f"""
SELECT min(MARCA) AS MARCA, min(LINHA) AS LINHA, CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM vendas GROUP BY {DUCK_NAME_KEY.format(c="MARCA")}, {DUCK_NAME_KEY.format(c="LINHA")}
"""


def sales_month_filter(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """All fact rows of one calendar month, every column unchanged."""
    return consolidate.month_rows(tables.sales(spark, tables_dir), year, month)


SALES_MONTH_FILTER_SQL = """
SELECT * FROM vendas WHERE year(DATA_VENDA) = 2019 AND month(DATA_VENDA) = 12
"""


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and totals of the facts and the four summaries, from one scan."""
    return consolidate.reconciliation(tables.sales(spark, tables_dir))


SUMMARY_RECONCILIATION_SQL = """
WITH k AS (SELECT MARCA, LINHA, year(DATA_VENDA) AS ANO, month(DATA_VENDA) AS MES, QTD_VENDA FROM vendas),
s AS (
  SELECT 'facts' AS summary, count(*) AS groups, sum(QTD_VENDA) AS total FROM k
  UNION ALL SELECT 'year_month', count(*), sum(t) FROM (SELECT sum(QTD_VENDA) t FROM k GROUP BY ANO, MES)
  UNION ALL SELECT 'brand_line', count(*), sum(t) FROM (SELECT sum(QTD_VENDA) t FROM k GROUP BY MARCA, LINHA)
  UNION ALL SELECT 'brand_month', count(*), sum(t) FROM (SELECT sum(QTD_VENDA) t FROM k GROUP BY MARCA, ANO, MES)
  UNION ALL SELECT 'line_month', count(*), sum(t) FROM (SELECT sum(QTD_VENDA) t FROM k GROUP BY LINHA, ANO, MES)
)
SELECT summary, CAST(groups AS BIGINT) AS groups, CAST(total AS BIGINT) AS total,
       total IS NOT DISTINCT FROM (SELECT total FROM s WHERE summary = 'facts') AS matches_facts
FROM s
"""


def line_month_int_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-month totals too large for a 32-bit summary column."""
    summary = consolidate.units_by_line_month(tables.sales(spark, tables_dir), sort=False)
    return consolidate.int_overflow(summary)


LINE_MONTH_INT_OVERFLOW_SQL = """
SELECT * FROM (
  SELECT LINHA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
         CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
  FROM vendas GROUP BY 1, 2, 3)
WHERE QTD_VENDA > 2147483647 OR QTD_VENDA < -2147483648
"""


def top_line_of_month(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """The best-selling line of one month, from the line-month summary.

    Only the month's rows are summarised: the sale-time range reaches the Parquet
    scan, which skips row groups (and partitions, for a table partitioned by
    month) outside it.
    """
    month_sales = consolidate.month_rows(tables.sales(spark, tables_dir), year, month)
    summary = consolidate.units_by_line_month(month_sales, sort=False)
    return ranking.top_of_month(summary, year, month, "LINHA")


_DUCK_LINE_MONTH = """
  SELECT LINHA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
         CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
  FROM vendas GROUP BY 1, 2, 3
"""

TOP_LINE_OF_MONTH_SQL = f"""
SELECT * FROM (
  SELECT * FROM ({_DUCK_LINE_MONTH}) WHERE ANO = 2019 AND MES = 12
  ORDER BY QTD_VENDA DESC NULLS LAST, LINHA ASC NULLS LAST LIMIT 1)
WHERE LINHA IS NOT NULL
"""


def search_term_of_month(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """The post search term of a month: its top line, the separator and the store suffix."""
    top = top_line_of_month(spark, tables_dir, year, month)
    return top.select("LINHA", search_term("LINHA", suffix, separator).alias("term"))


SEARCH_TERM_SQL = f"SELECT LINHA, LINHA || 'Loja' AS term FROM ({TOP_LINE_OF_MONTH_SQL})"


def top_line_every_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling line of every month."""
    summary = consolidate.units_by_line_month(tables.sales(spark, tables_dir), sort=False)
    return ranking.top_per_month(summary, "LINHA")


TOP_LINE_EVERY_MONTH_SQL = f"""
SELECT ANO, MES, LINHA, QTD_VENDA FROM (
  SELECT *, row_number() OVER (PARTITION BY ANO, MES ORDER BY QTD_VENDA DESC NULLS LAST, LINHA ASC NULLS LAST) AS rn
  FROM ({_DUCK_LINE_MONTH}) WHERE ANO IS NOT NULL AND MES IS NOT NULL)
WHERE rn = 1 AND LINHA IS NOT NULL
"""


def top_brand_every_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling brand of every month (raw names, variants separate)."""
    summary = consolidate.units_by_brand_month(tables.sales(spark, tables_dir), sort=False)
    return ranking.top_per_month(summary, "MARCA")


TOP_BRAND_EVERY_MONTH_SQL = """
SELECT ANO, MES, MARCA, QTD_VENDA FROM (
  SELECT *, row_number() OVER (PARTITION BY ANO, MES ORDER BY QTD_VENDA DESC NULLS LAST, MARCA ASC NULLS LAST) AS rn
  FROM (SELECT MARCA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
               CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA FROM vendas GROUP BY 1, 2, 3)
  WHERE ANO IS NOT NULL AND MES IS NOT NULL)
WHERE rn = 1 AND MARCA IS NOT NULL
"""


def brand_rank_within_line_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by units within each line and month (1, 1, 3 on ties)."""
    sales = tables.sales(spark, tables_dir)
    summary = consolidate.units_by(sales, ("LINHA", "ANO", "MES", "MARCA"))
    return ranking.rank_within(summary, ["LINHA", "ANO", "MES"])


BRAND_RANK_WITHIN_LINE_MONTH_SQL = """
SELECT LINHA, ANO, MES, MARCA, QTD_VENDA,
       CAST(rank() OVER (PARTITION BY LINHA, ANO, MES ORDER BY QTD_VENDA DESC NULLS LAST) AS INTEGER) AS position
FROM (SELECT LINHA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES, MARCA,
             CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA FROM vendas GROUP BY 1, 2, 3, 4)
"""


def line_month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's monthly units beside the previous calendar month's units."""
    summary = consolidate.units_by_line_month(tables.sales(spark, tables_dir), sort=False)
    return ranking.month_over_month(summary, "LINHA")


LINE_MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH s AS (SELECT * FROM ({_DUCK_LINE_MONTH}) WHERE LINHA IS NOT NULL AND ANO IS NOT NULL AND MES IS NOT NULL)
SELECT a.LINHA, a.ANO, a.MES, a.QTD_VENDA, b.QTD_VENDA AS previous, a.QTD_VENDA - b.QTD_VENDA AS change
FROM s a LEFT JOIN s b
  ON a.LINHA = b.LINHA AND a.ANO * 12 + a.MES - 1 = b.ANO * 12 + b.MES
"""


def sales_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows present two or more times as exact copies, with the copy count."""
    return quality.duplicate_rows(tables.sales(spark, tables_dir))


SALES_DUPLICATE_ROWS_SQL = """
SELECT ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA, QTD_VENDA, source_file, loaded_at, count(*) AS copies
FROM vendas GROUP BY ALL HAVING count(*) >= 2
"""


def sales_late_rows(spark: SparkSession, tables_dir: str, days: int = 45) -> DataFrame:
    """Fact rows loaded long after their sale month closed."""
    return quality.late_rows(tables.sales(spark, tables_dir), days)


def sales_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand names written in several variants that a collated comparison merges."""
    return quality.name_variants(tables.sales(spark, tables_dir), "MARCA")


SALES_NAME_VARIANTS_SQL = f"""
WITH raw AS (SELECT MARCA, count(*) AS n FROM vendas WHERE MARCA IS NOT NULL GROUP BY MARCA)
SELECT min(MARCA) AS name, list_sort(list(MARCA)) AS variants, CAST(sum(n) AS BIGINT) AS row_count
FROM raw GROUP BY {DUCK_NAME_KEY.format(c="MARCA")} HAVING count(*) >= 2
"""


SALES_LATE_ROWS_SQL = """
WITH v AS (
  SELECT *, epoch_us(date_trunc('month', DATA_VENDA) + INTERVAL 1 MONTH) AS close_us FROM vendas
  WHERE DATA_VENDA IS NOT NULL)
SELECT MARCA, LINHA, DATA_VENDA, QTD_VENDA, source_file, loaded_at,
       CAST(floor((epoch_us(loaded_at) - close_us) / 86400000000) AS INTEGER) AS days_late
FROM v WHERE epoch_us(loaded_at) >= close_us + 45 * CAST(86400000000 AS BIGINT)
"""


def line_share_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's units beside the month's units and its share of them.

    Months and lines with NULL keys are left out; ``share`` is NULL when the
    month's total is NULL or zero.  The window runs over one month's lines.
    """
    summary = consolidate.units_by_line_month(tables.sales(spark, tables_dir), sort=False)
    return ranking.share_of_group(summary, ["ANO", "MES"], "LINHA")


LINE_SHARE_OF_MONTH_SQL = f"""
SELECT LINHA, ANO, MES, QTD_VENDA, CAST(sum(QTD_VENDA) OVER (PARTITION BY ANO, MES) AS BIGINT) AS month_total,
       CASE WHEN sum(QTD_VENDA) OVER (PARTITION BY ANO, MES) <> 0
            THEN QTD_VENDA / sum(QTD_VENDA) OVER (PARTITION BY ANO, MES) END AS share
FROM ({_DUCK_LINE_MONTH}) WHERE LINHA IS NOT NULL AND ANO IS NOT NULL AND MES IS NOT NULL
"""


def history_changes_by_load_month(spark: SparkSession, tables_dir: str, days: int = 45) -> DataFrame:
    """Per load month (UTC), the late rows it added to closed months and their units."""
    return quality.history_changes(tables.sales(spark, tables_dir), days)


HISTORY_CHANGES_BY_LOAD_MONTH_SQL = f"""
SELECT CAST(year(loaded_at) AS INTEGER) AS load_year, CAST(month(loaded_at) AS INTEGER) AS load_month,
       count(*) AS late_rows, CAST(sum(QTD_VENDA) AS BIGINT) AS late_units,
       count(DISTINCT strftime(DATA_VENDA, '%Y-%m')) AS months_changed
FROM ({SALES_LATE_ROWS_SQL}) GROUP BY 1, 2
"""


def top_lines_per_month(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling lines of every month, for monthly mix dashboards."""
    summary = consolidate.units_by_line_month(tables.sales(spark, tables_dir), sort=False)
    return ranking.top_k_per_month(summary, "LINHA", k)


TOP_LINES_PER_MONTH_SQL = f"""
SELECT ANO, MES, CAST(position AS INTEGER) AS position, LINHA, QTD_VENDA FROM (
  SELECT *, row_number() OVER (PARTITION BY ANO, MES ORDER BY QTD_VENDA DESC NULLS LAST, LINHA ASC NULLS LAST) AS position
  FROM ({_DUCK_LINE_MONTH}) WHERE ANO IS NOT NULL AND MES IS NOT NULL)
WHERE position <= 3
"""


def brand_month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's monthly units beside the previous calendar month's units and the change."""
    summary = consolidate.units_by_brand_month(tables.sales(spark, tables_dir), sort=False)
    return ranking.month_over_month(summary, "MARCA")


BRAND_MONTH_OVER_MONTH_CHANGE_SQL = """
WITH s AS (
  SELECT MARCA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
         CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
  FROM vendas WHERE MARCA IS NOT NULL AND DATA_VENDA IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.MARCA, a.ANO, a.MES, a.QTD_VENDA, b.QTD_VENDA AS previous, a.QTD_VENDA - b.QTD_VENDA AS change
FROM s a LEFT JOIN s b
  ON a.MARCA = b.MARCA AND a.ANO * 12 + a.MES - 1 = b.ANO * 12 + b.MES
"""


def sales_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per store, year and month; the store is the one listed for the row's workbook."""
    return consolidate.units_by_store_month(tables.sales(spark, tables_dir), tables.workbook_stores(spark, tables_dir))


SALES_BY_STORE_MONTH_SQL = """
SELECT s.ID_LOJA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
       CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM vendas v LEFT JOIN workbook_stores s ON v.source_file = s.source_file
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""


def top_line_deciding_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows without which a month's best-selling line would be another one."""
    return ranking.deciding_rows(tables.sales(spark, tables_dir))
