"""Post collection: the newest posts about a month's best-selling line, stored flat."""

from __future__ import annotations

from pyspark.sql import DataFrame

from varejo.jobs import store
from varejo.operators import posts as P
from varejo.operators import ranking


def collect_posts(
    line_month: DataFrame,
    posts: DataFrame,
    texts: DataFrame,
    table: str,
    year: int,
    month: int,
    suffix: str = "Loja",
    separator: str = "",
    lang: str = "pt",
    limit: int = 50,
    mode: str = "append",
) -> DataFrame:
    """Find the month's top line in the line-month summary, collect and store its posts.

    ``line_month`` is the summary to read (pass the fresh snapshot, not a table
    holding many appended snapshots, unless that is what is wanted).  No top line
    or no matching post stores nothing and returns an empty six-column result.
    """
    top = ranking.top_of_month(line_month, year, month, "LINHA")
    rows = P.collected_rows(top, posts, texts, suffix, separator, lang, limit).checkpoint()
    store.write(rows, table, mode)
    return rows
