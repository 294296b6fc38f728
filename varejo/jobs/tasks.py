"""Jobs run once over a tables folder, each in a fresh workspace.

Each function takes a Spark session and the folder holding the input tables,
runs one job into new catalog tables under the shared checkpoint folder and
returns what the job stored or reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from varejo import schemas
from varejo.jobs import archive, daily, ingest, lifecycle, refresh, repair, store
from varejo.jobs.collect import collect_posts
from varejo.jobs.workspace import Workspace
from varejo.operators import workbooks
from varejo.plans.posts import COLLECT_TOP_LINE_POSTS_SQL
from varejo.plans.sales import (
    DEFAULT_LANG,
    DEFAULT_LIMIT,
    DEFAULT_MONTH,
    DEFAULT_SEPARATOR,
    DEFAULT_SUFFIX,
    DEFAULT_YEAR,
)
from varejo.plans.workbooks import WORKBOOK_FOLDER_INGEST_SQL
from varejo.sources import tables


def _refresh(spark: SparkSession, tables_dir: str, name: str, mode: str = "append") -> DataFrame:
    ws = Workspace(spark, "refresh")
    sales = tables.sales(spark, tables_dir)
    return refresh.refresh_summary(sales, name, ws.table(schemas.SUMMARY_TABLES[name]), mode)


def refresh_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute units per year and month and append the snapshot to its summary table."""
    return _refresh(spark, tables_dir, "year_month")


def refresh_sales_by_brand_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute units per brand and line and append the snapshot to its summary table."""
    return _refresh(spark, tables_dir, "brand_line")


def refresh_sales_by_brand_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute units per brand, year and month and append the snapshot."""
    return _refresh(spark, tables_dir, "brand_month")


def refresh_sales_by_line_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute units per line, year and month and append the snapshot."""
    return _refresh(spark, tables_dir, "line_month")


def refresh_all_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four summaries from one scan, each written to its own table, returned stacked."""
    ws = Workspace(spark, "refresh_all")
    targets = {name: ws.table(t) for name, t in schemas.SUMMARY_TABLES.items()}
    return refresh.refresh_all(tables.sales(spark, tables_dir), targets)


def collect_top_line_posts(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Refresh the line-month summary, then collect and store posts about the top line."""
    ws = Workspace(spark, "collect")
    sales = tables.sales(spark, tables_dir)
    line_month = refresh.refresh_summary(sales, "line_month", ws.table(schemas.SUMMARY_TABLES["line_month"]))
    return collect_posts(
        line_month,
        tables.posts(spark, tables_dir),
        tables.post_texts(spark, tables_dir),
        ws.table(schemas.COLLECTED_TABLE),
        year,
        month,
        suffix,
        separator,
        lang,
        limit,
    )


def workbook_folder_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every readable workbook's first sheet into a new fact table and return it."""
    ws = Workspace(spark, "ingest")
    return ingest.ingest(
        tables.workbook_files(spark, tables_dir),
        tables.workbook_rows(spark, tables_dir),
        ws.table("sales_ingested"),
        ws.table("sales_quarantine"),
        ws.table("rejected_workbooks"),
    )


def workbook_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of rows with unconvertible cells and return it."""
    quarantine = Workspace(spark, "quarantine").table("sales_quarantine")
    files, rows = tables.workbook_files(spark, tables_dir), tables.workbook_rows(spark, tables_dir)
    store.append(workbooks.bad_rows(files, rows), quarantine)
    return spark.table(quarantine)


def workbook_ingest_resume(
    spark: SparkSession, tables_dir: str, batch_files: int = 8, database: str | None = None
) -> DataFrame:
    """Load the workbooks in recorded batches until none is pending; return the fact table.

    Pass the ``database`` of an earlier, stopped run to resume it: files its
    ledger records are not read again.
    """
    ws = Workspace(spark, "ingest_resume", database)
    return ingest.ingest_resumable(
        tables.workbook_files(spark, tables_dir),
        tables.workbook_rows(spark, tables_dir),
        ws.table("sales_ingested"),
        ws.table("ingested_files"),
        ws.table("sales_quarantine"),
        batch_files=batch_files,
    )


def post_archive_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the landed post archive with its declared schema into a typed post table."""
    ws = Workspace(spark, "posts")
    return archive.load_post_archive(spark, tables.table_path(tables_dir, "posts"), ws.table("posts"))


def raw_workbook_archive(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Archive the raw rows of all landed workbooks at ``location`` and return the archive."""
    location = location or Workspace(spark, "raw_archive").path("workbook_rows")
    files, rows = tables.workbook_files(spark, tables_dir), tables.workbook_rows(spark, tables_dir)
    return archive.archive_workbook_rows(files, rows, location)


def reloaded_sales_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take later loads of the same sales out of the facts and refresh the summaries."""
    ws = Workspace(spark, "repair")
    targets = {name: ws.table(t) for name, t in schemas.SUMMARY_TABLES.items()}
    sales = tables.sales(spark, tables_dir)
    return repair.repair_reloads(sales, ws.table(schemas.SALES_TABLE), ws.table("sales_reloaded"), targets)


def sales_names_and_ids_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every sale its missing brand and line ids and one name per id, and refresh the summaries."""
    ws = Workspace(spark, "names")
    targets = {name: ws.table(t) for name, t in schemas.SUMMARY_TABLES.items()}
    return repair.repair_names(tables.sales(spark, tables_dir), ws.table(schemas.SALES_TABLE), targets)


def daily_refresh_run(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
    limit: int = DEFAULT_LIMIT,
    mode: str = "append",
    database: str | None = None,
    run_id: str | None = None,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """The daily run: load new workbooks, refresh the summaries, collect posts for the top line.

    Pass the same ``database`` of a lasting catalog every day: a workbook loaded by an
    earlier run is not loaded again.  Without one, the run starts from ``vendas`` in a new database.
    """
    ws = Workspace(spark, "daily", database)
    daily.start_facts(tables.sales(spark, tables_dir), ws)
    return daily.run_daily(
        ws,
        tables.workbook_files(spark, tables_dir),
        tables.workbook_rows(spark, tables_dir),
        tables.posts(spark, tables_dir),
        tables.post_texts(spark, tables_dir),
        run_id, run_at, year, month, suffix, separator, lang, limit, mode,
    )


def daily_run_history(
    spark: SparkSession,
    tables_dir: str,
    run_times: str = "2020-01-01T03:00Z,2021-02-01T03:00Z,2021-02-02T03:00Z",
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
    limit: int = DEFAULT_LIMIT,
    mode: str = "append",
) -> DataFrame:
    """Start the daily run at each of the comma-separated times and report what each run did."""
    ws = Workspace(spark, "daily_history")
    for time in run_times.split(","):
        run_at = dt.datetime.fromisoformat(time)
        daily_refresh_run(
            spark, tables_dir, year, month, suffix, separator, lang, limit, mode, ws.database, run_id=time, run_at=run_at
        )
    return daily.run_history(spark, ws)


def fact_table_lifecycle(spark: SparkSession, tables_dir: str, drop: str | None = None) -> DataFrame:
    """Create a namespace and the five typed empty tables, describe them, drop one on request.

    The fact table ``sales`` takes the names and types of the first six columns
    of the given ``vendas``.  The description is taken before ``drop`` is applied.
    """
    ws = Workspace(spark, "lifecycle")
    namespace = f"{ws.database}_retail"
    lifecycle.create_namespace(spark, namespace, ws.path("retail"))
    fact = tables.read_table(spark, tables_dir, "vendas").schema  # as stored, not as declared
    created = lifecycle.create_tables(spark, f"`{namespace}`", fact)
    description = lifecycle.describe(spark, created)
    if drop is not None:
        lifecycle.drop_table(spark, f"`{namespace}`.`{drop}`")
    return description


REFRESH_ALL_SUMMARIES_SQL = """
WITH k AS (SELECT MARCA, LINHA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
                  QTD_VENDA FROM vendas)
SELECT 'year_month' AS summary, NULL::VARCHAR AS MARCA, NULL::VARCHAR AS LINHA, ANO, MES,
       CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA FROM k GROUP BY ANO, MES
UNION ALL SELECT 'brand_line', MARCA, LINHA, NULL, NULL, CAST(sum(QTD_VENDA) AS BIGINT) FROM k GROUP BY MARCA, LINHA
UNION ALL SELECT 'brand_month', MARCA, NULL, ANO, MES, CAST(sum(QTD_VENDA) AS BIGINT) FROM k GROUP BY MARCA, ANO, MES
UNION ALL SELECT 'line_month', NULL, LINHA, ANO, MES, CAST(sum(QTD_VENDA) AS BIGINT) FROM k GROUP BY LINHA, ANO, MES
"""

POST_ARCHIVE_LOAD_SQL = 'SELECT id, created_at, lang, text, source, "user", entities FROM posts'


# The five tables as declared: names, column order, types, all nullable.
FACT_TABLE_LIFECYCLE_SQL = """
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, nullable FROM (VALUES
    ('sales', 1, 'ID_MARCA', 'bigint', true),
    ('sales', 2, 'MARCA', 'string', true),
    ('sales', 3, 'ID_LINHA', 'bigint', true),
    ('sales', 4, 'LINHA', 'string', true),
    ('sales', 5, 'DATA_VENDA', 'timestamp_ntz', true),
    ('sales', 6, 'QTD_VENDA', 'bigint', true),
    ('sales_consolidated_year_month', 1, 'ANO', 'int', true),
    ('sales_consolidated_year_month', 2, 'MES', 'int', true),
    ('sales_consolidated_year_month', 3, 'QTD_VENDA', 'bigint', true),
    ('sales_consolidated_marca_linha', 1, 'MARCA', 'string', true),
    ('sales_consolidated_marca_linha', 2, 'LINHA', 'string', true),
    ('sales_consolidated_marca_linha', 3, 'QTD_VENDA', 'bigint', true),
    ('sales_consolidated_marca_ano_mes', 1, 'MARCA', 'string', true),
    ('sales_consolidated_marca_ano_mes', 2, 'ANO', 'int', true),
    ('sales_consolidated_marca_ano_mes', 3, 'MES', 'int', true),
    ('sales_consolidated_marca_ano_mes', 4, 'QTD_VENDA', 'bigint', true),
    ('sales_consolidated_linha_ano_mes', 1, 'LINHA', 'string', true),
    ('sales_consolidated_linha_ano_mes', 2, 'ANO', 'int', true),
    ('sales_consolidated_linha_ano_mes', 3, 'MES', 'int', true),
    ('sales_consolidated_linha_ano_mes', 4, 'QTD_VENDA', 'bigint', true)
) AS t(table_name, position, column_name, data_type, nullable)
"""

# The default collection over the stored sales plus the rows the run loads from workbooks.
DAILY_REFRESH_RUN_SQL = COLLECT_TOP_LINE_POSTS_SQL.replace("FROM vendas", f"""FROM (
  SELECT ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA, QTD_VENDA FROM vendas
  UNION ALL SELECT ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA, QTD_VENDA FROM ({WORKBOOK_FOLDER_INGEST_SQL}))""")

RELOADED_SALES_REPAIR_SQL = """
SELECT * FROM vendas QUALIFY loaded_at = min(loaded_at) OVER (
  PARTITION BY ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA, QTD_VENDA, source_file)
"""

# Frequencies are counted over the sales as given; ids are filled in before names are replaced.
SALES_NAMES_AND_IDS_REPAIR_SQL = """
WITH brand_id AS (
  SELECT MARCA AS name, ID_MARCA AS id FROM vendas WHERE MARCA IS NOT NULL AND ID_MARCA IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY MARCA ORDER BY count(*) DESC, ID_MARCA) = 1),
brand_name AS (
  SELECT ID_MARCA AS id, MARCA AS name FROM vendas WHERE MARCA IS NOT NULL AND ID_MARCA IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY ID_MARCA ORDER BY count(*) DESC, MARCA) = 1),
line_id AS (
  SELECT LINHA AS name, ID_LINHA AS id FROM vendas WHERE LINHA IS NOT NULL AND ID_LINHA IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY LINHA ORDER BY count(*) DESC, ID_LINHA) = 1),
line_name AS (
  SELECT ID_LINHA AS id, LINHA AS name FROM vendas WHERE LINHA IS NOT NULL AND ID_LINHA IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY ID_LINHA ORDER BY count(*) DESC, LINHA) = 1)
SELECT coalesce(v.ID_MARCA, bi.id) AS ID_MARCA, coalesce(bn.name, v.MARCA) AS MARCA,
       coalesce(v.ID_LINHA, li.id) AS ID_LINHA, coalesce(ln.name, v.LINHA) AS LINHA,
       v.DATA_VENDA, v.QTD_VENDA, v.source_file, v.loaded_at
FROM vendas v
LEFT JOIN brand_id bi ON v.MARCA = bi.name LEFT JOIN brand_name bn ON coalesce(v.ID_MARCA, bi.id) = bn.id
LEFT JOIN line_id li ON v.LINHA = li.name LEFT JOIN line_name ln ON coalesce(v.ID_LINHA, li.id) = ln.id
"""

RAW_WORKBOOK_ARCHIVE_SQL = """
SELECT r.*, f.modified_at, CAST(year(f.modified_at) AS INTEGER) AS ANO, CAST(month(f.modified_at) AS INTEGER) AS MES,
       CAST(nullif(list_position(f.sheets, r.sheet), 0) AS INTEGER) AS sheet_position
FROM workbook_rows r LEFT JOIN workbook_files f ON r.path = f.path
"""
