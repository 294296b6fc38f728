"""varejo: retail sales analytics on Spark.

Loads workbook sales rows into a typed fact table, consolidates units sold by
month, brand and product line, finds a period's best-selling line and uses it to
search, enrich and flatten an archive of social posts.  Every step is a lazy
DataFrame transformation; jobs write their results to catalog tables.
"""

__all__ = ["schemas"]
