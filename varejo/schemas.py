"""Declared schemas of every table the library reads or writes.

Column names keep the sale system's own (Portuguese) names: MARCA is the brand,
LINHA the product line, DATA_VENDA the sale time, QTD_VENDA the units sold,
ANO and MES the calendar year and month.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six columns of one sale row, in the order workbooks and the fact table use.
FACT_COLUMNS = ("ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA")

SALE = T.StructType(
    [
        T.StructField("ID_MARCA", T.LongType()),
        T.StructField("MARCA", T.StringType()),
        T.StructField("ID_LINHA", T.LongType()),
        T.StructField("LINHA", T.StringType()),
        T.StructField("DATA_VENDA", T.TimestampNTZType()),
        T.StructField("QTD_VENDA", T.LongType()),
    ]
)

# The fact table as loaded: the sale columns plus where and when each row came in.
FACT = T.StructType(
    SALE.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Rows produced by workbook ingest: the sale columns plus the file and sheet row.
INGESTED = T.StructType(
    SALE.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.IntegerType()),
    ]
)

# The four stored unit summaries.  Totals are 64-bit: 32-bit columns overflow.
YEAR_MONTH = T.StructType(
    [
        T.StructField("ANO", T.IntegerType()),
        T.StructField("MES", T.IntegerType()),
        T.StructField("QTD_VENDA", T.LongType()),
    ]
)
BRAND_LINE = T.StructType(
    [
        T.StructField("MARCA", T.StringType()),
        T.StructField("LINHA", T.StringType()),
        T.StructField("QTD_VENDA", T.LongType()),
    ]
)
BRAND_MONTH = T.StructType(
    [
        T.StructField("MARCA", T.StringType()),
        T.StructField("ANO", T.IntegerType()),
        T.StructField("MES", T.IntegerType()),
        T.StructField("QTD_VENDA", T.LongType()),
    ]
)
LINE_MONTH = T.StructType(
    [
        T.StructField("LINHA", T.StringType()),
        T.StructField("ANO", T.IntegerType()),
        T.StructField("MES", T.IntegerType()),
        T.StructField("QTD_VENDA", T.LongType()),
    ]
)

# Stored table names of the fact table and the four summaries.
SALES_TABLE = "sales"
SUMMARY_TABLES = {
    "year_month": "sales_consolidated_year_month",
    "brand_line": "sales_consolidated_marca_linha",
    "brand_month": "sales_consolidated_marca_ano_mes",
    "line_month": "sales_consolidated_linha_ano_mes",
}
SUMMARY_SCHEMAS = {
    "year_month": YEAR_MONTH,
    "brand_line": BRAND_LINE,
    "brand_month": BRAND_MONTH,
    "line_month": LINE_MONTH,
}

# A post as archived from the search service, nesting kept.
POST_USER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("verified", T.BooleanType()),
    ]
)
POST_ENTITIES = T.StructType(
    [
        T.StructField(
            "hashtags",
            T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
        )
    ]
)
POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("user", POST_USER),
        T.StructField("entities", POST_ENTITIES),
    ]
)
# The archive adds the time each post was fetched.
ARCHIVED_POST = T.StructType(POST.fields + [T.StructField("fetched_at", T.TimestampType())])

POST_TEXT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("full_text", T.StringType()),
    ]
)

# The stored shape of a collected post: six flat columns, no post id.
COLLECTED_POST = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("user_location", T.StringType()),
        T.StructField("user_verified", T.BooleanType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
COLLECTED_TABLE = "twitter"

# Listing of the workbook landing folders, one row per entry.
WORKBOOK_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("magic", T.BinaryType()),
        T.StructField("sheets", T.ArrayType(T.StringType())),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

# Cell text of one data row of a workbook sheet, columns named by the fact schema.
WORKBOOK_ROW = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FACT_COLUMNS]
)

# One row per daily run: what it loaded, the best line it found and the posts it collected.
RUN_HISTORY = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("files_loaded", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("LINHA", T.StringType()),
        T.StructField("posts_collected", T.LongType()),
    ]
)

# The store that each workbook comes from.
WORKBOOK_STORE = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("ID_LOJA", T.LongType())]
)
