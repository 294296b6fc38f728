"""Units sold per month, brand and product line.

The four summaries group the fact rows by name (brand ``MARCA``, line ``LINHA``)
and by the calendar year ``ANO`` and month ``MES`` of the sale time.  Standard SQL
grouping rules hold: NULL keys form a group, the sum skips NULL quantities, an
all-NULL group sums to NULL, repeated rows all count and months without sales
have no row.  Totals are 64-bit.

Each summary is a partial aggregate on the map side, one shuffle on the (small)
key set and a final aggregate; only the key and quantity columns are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varejo.functions.calendar import in_month, month_of, year_of
from varejo.functions.text import name_key

# Grouping keys of each stored summary.
SUMMARY_KEYS: dict[str, tuple[str, ...]] = {
    "year_month": ("ANO", "MES"),
    "brand_line": ("MARCA", "LINHA"),
    "brand_month": ("MARCA", "ANO", "MES"),
    "line_month": ("LINHA", "ANO", "MES"),
}

# grouping_id() of each summary over the columns (MARCA, LINHA, ANO, MES): a bit is
# set for every column the summary does not group by, the first column highest.
_GROUPING_IDS = {"year_month": 12, "brand_line": 3, "brand_month": 4, "line_month": 8}
ALL_KEYS = ("MARCA", "LINHA", "ANO", "MES")


def _key(name: str) -> Column:
    if name == "ANO":
        return year_of("DATA_VENDA").alias("ANO")
    if name == "MES":
        return month_of("DATA_VENDA").alias("MES")
    return F.col(name)


def keyed_sales(sales: DataFrame) -> DataFrame:
    """The fact rows reduced to the summary keys and the quantity."""
    return sales.select(*[_key(k) for k in ALL_KEYS], "QTD_VENDA")


def units_by(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of ``QTD_VENDA`` per distinct key tuple, unordered."""
    return sales.groupBy(*[_key(k) for k in keys]).agg(F.sum("QTD_VENDA").alias("QTD_VENDA"))


def ordered(summary: DataFrame, name: str) -> DataFrame:
    """A summary in its stored order.

    Brand × line is ordered by units, largest first, NULL last, ties by the names;
    the others by their keys ascending, NULLs first.
    """
    if name == "brand_line":
        return summary.orderBy(F.col("QTD_VENDA").desc_nulls_last(), F.col("MARCA").asc(), F.col("LINHA").asc())
    return summary.orderBy(*[F.col(k).asc_nulls_first() for k in SUMMARY_KEYS[name]])


def summary(sales: DataFrame, name: str, sort: bool = True) -> DataFrame:
    """One of the four named summaries: year_month, brand_line, brand_month, line_month."""
    result = units_by(sales, SUMMARY_KEYS[name])
    return ordered(result, name) if sort else result


def units_by_store_month(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Units per store and month; files without a listed store give a NULL store.

    Sales are summed per file first, so a file with very many rows joins as one row a month.
    """
    per_file = units_by(sales, ["source_file", "ANO", "MES"])
    listed = per_file.join(stores.select("source_file", "ID_LOJA"), "source_file", "left")
    keys = ["ID_LOJA", "ANO", "MES"]
    totals = listed.groupBy(*keys).agg(F.sum("QTD_VENDA").alias("QTD_VENDA"))
    return totals.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def units_by_month(sales: DataFrame, sort: bool = True) -> DataFrame:
    return summary(sales, "year_month", sort)


def units_by_brand_line(sales: DataFrame, sort: bool = True) -> DataFrame:
    return summary(sales, "brand_line", sort)


def units_by_brand_month(sales: DataFrame, sort: bool = True) -> DataFrame:
    return summary(sales, "brand_month", sort)


def units_by_line_month(sales: DataFrame, sort: bool = True) -> DataFrame:
    return summary(sales, "line_month", sort)


def _summary_name() -> Column:
    """The summary that a row of a ``GROUPING SETS`` aggregate belongs to, from its ``gid``."""
    name = F.lit(None).cast("string")
    for summary_name, gid in _GROUPING_IDS.items():
        name = F.when(F.col("gid") == gid, F.lit(summary_name)).otherwise(name)
    return name


def all_summaries(sales: DataFrame) -> DataFrame:
    """All four summaries from one scan, stacked, with a ``summary`` name column.

    One ``GROUPING SETS`` aggregate replaces four scans of the fact table.  A real
    NULL name or date is told apart from a column the summary does not group by
    through ``grouping_id()``, never through the NULL itself.
    """
    keyed = keyed_sales(sales)
    sets = [[F.col(k) for k in SUMMARY_KEYS[name]] for name in _GROUPING_IDS]
    grouped = keyed.groupingSets(sets, *[F.col(k) for k in ALL_KEYS]).agg(
        F.sum("QTD_VENDA").alias("QTD_VENDA"), F.grouping_id().alias("gid")
    )
    return grouped.select(_summary_name().alias("summary"), *ALL_KEYS, "QTD_VENDA")


def all_summary_counts(signed: DataFrame) -> DataFrame:
    """All four summaries of rows that count with their ``sign`` (1 or -1), with their counts.

    ``sale_rows`` counts the rows and ``unit_rows`` those with a quantity, so the summaries of
    added and removed rows can be merged into stored ones.
    """
    units = F.col("QTD_VENDA") * F.col("sign")
    keyed = signed.select(*[_key(k) for k in ALL_KEYS], units.alias("QTD_VENDA"), "sign")
    sets = [[F.col(k) for k in SUMMARY_KEYS[name]] for name in _GROUPING_IDS]
    grouped = keyed.groupingSets(sets, *[F.col(k) for k in ALL_KEYS]).agg(
        F.sum("QTD_VENDA").alias("QTD_VENDA"), F.sum("sign").alias("sale_rows"),
        F.sum(F.when(F.col("QTD_VENDA").isNotNull(), F.col("sign")).otherwise(0)).alias("unit_rows"),
        F.grouping_id().alias("gid"),
    )
    return grouped.select(_summary_name().alias("summary"), *ALL_KEYS, "QTD_VENDA", "sale_rows", "unit_rows")


def split_summary(stacked: DataFrame, name: str, *more: str) -> DataFrame:
    """One summary's rows and columns out of :func:`all_summaries`, with ``more`` columns."""
    return stacked.where(F.col("summary") == name).select(*SUMMARY_KEYS[name], "QTD_VENDA", *more)


def stack_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Separate summaries in the shape of :func:`all_summaries`."""
    parts = [
        rows.select(F.lit(name).alias("summary"), *[F.col(k) if k in SUMMARY_KEYS[name] else F.lit(None).alias(k) for k in ALL_KEYS], "QTD_VENDA")
        for name, rows in summaries.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, repeated rows and rows with NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def month_rows(sales: DataFrame, year: int, month: int) -> DataFrame:
    """All fact rows of one calendar month, as a range predicate the scan can prune on."""
    return sales.where(in_month("DATA_VENDA", year, month))


def units_by_collated(sales: DataFrame, keys: Sequence[str], collated: Sequence[str]) -> DataFrame:
    """Like :func:`units_by`, merging name variants of the ``collated`` key columns.

    Names match when equal after canonical normalisation, ignoring case, accents
    and trailing spaces.  Each output name is the smallest raw name of its group in
    code point order.  The exact summary is computed first with a hash aggregate,
    so the collated regrouping only touches the (small) set of distinct raw names.
    """
    exact = units_by(sales, keys)
    group_cols = [name_key(k).alias(f"_key_{k}") if k in collated else F.col(k) for k in keys]
    labels = [F.min(k).alias(k) for k in keys if k in collated]
    merged = exact.groupBy(*group_cols).agg(*labels, F.sum("QTD_VENDA").alias("QTD_VENDA"))
    return merged.select(*keys, "QTD_VENDA")


def int_overflow(summary: DataFrame) -> DataFrame:
    """Summary rows whose total does not fit a 32-bit integer column."""
    q = F.col("QTD_VENDA")
    return summary.where((q > F.lit(2147483647)) | (q < F.lit(-2147483648)))


def reconciliation(sales: DataFrame) -> DataFrame:
    """Row count and unit total of the facts and of each summary, from one scan.

    One ``GROUPING SETS`` aggregate computes the four summaries and the grand
    total; a second, tiny aggregate counts groups and sums per summary.
    ``matches_facts`` is true when a summary's total equals the facts' total.
    """
    keyed = keyed_sales(sales)
    sets = [[F.col(k) for k in SUMMARY_KEYS[name]] for name in _GROUPING_IDS] + [[]]
    grouped = keyed.groupingSets(sets, *[F.col(k) for k in ALL_KEYS]).agg(
        F.sum("QTD_VENDA").alias("total"), F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("gid")
    )
    name = F.lit("facts")
    for summary_name, gid in _GROUPING_IDS.items():
        name = F.when(F.col("gid") == gid, F.lit(summary_name)).otherwise(name)
    is_facts = F.col("gid") == F.lit(15)
    per_summary = grouped.groupBy(name.alias("summary")).agg(
        F.sum(F.when(is_facts, F.col("rows")).otherwise(F.lit(1))).cast("bigint").alias("groups"),
        F.sum("total").alias("total"),
    )
    # per_summary has exactly five rows, so a window over all of them is bounded.
    facts_total = F.max(F.when(F.col("summary") == "facts", F.col("total"))).over(Window.partitionBy())
    return per_summary.select(
        "summary", "groups", "total", F.col("total").eqNullSafe(facts_total).alias("matches_facts")
    )
