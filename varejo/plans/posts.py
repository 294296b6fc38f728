"""Read-only post reports: search, full text, flattening, hashtags and mentions.

Defaults follow the daily collection: posts in Portuguese about a product line
glued to the store word 'Loja' (for example 'CABELOSLoja').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.functions.calendar import month_of, year_of
from varejo.operators import consolidate, posts as P, ranking
from varejo.operators.joins import small_side
from varejo.plans.sales import (
    TOP_LINE_EVERY_MONTH_SQL,
    TOP_LINE_OF_MONTH_SQL,
    DEFAULT_LANG,
    DEFAULT_LIMIT,
    DEFAULT_MONTH,
    DEFAULT_SEPARATOR,
    DEFAULT_SUFFIX,
    DEFAULT_YEAR,
)
from varejo.sources import tables

# Search term of the search reports: the hair-care line glued to the store word.
DEFAULT_TERM = "CABELOSLoja"

# Words of a string in DuckDB, for the SQL statements below: the same split rule.
def _duck_words(c: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({c}), '[^\\p{{L}}\\p{{N}}_]+'), lambda w: w <> '')"


def _duck_match(term: str, text: str) -> str:
    t = _duck_words(term)
    return f"len({t}) > 0 AND list_has_all({_duck_words(text)}, {t})"


def post_search(
    spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, lang: str = DEFAULT_LANG
) -> DataFrame:
    """Distinct posts in ``lang`` whose text holds every word of ``term``."""
    return P.search_ids(tables.posts(spark, tables_dir), term, lang)


POST_SEARCH_SQL = f"""
SELECT DISTINCT id, created_at FROM posts
WHERE lang = 'pt' AND {_duck_match("'CABELOSLoja'", "text")}
"""


def post_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct post with its full text when the lookup has one, else its own text."""
    posts = P.distinct_posts(tables.posts(spark, tables_dir)).select("id", "text")
    return P.with_full_text(posts, tables.post_texts(spark, tables_dir)).select("id", "text", "from_lookup")


POST_FULL_TEXT_SQL = """
SELECT p.id, coalesce(t.full_text, p.text) AS text, t.id IS NOT NULL AS from_lookup
FROM (SELECT DISTINCT id, text FROM posts) p LEFT JOIN post_texts t ON p.id = t.id
"""


def post_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts flattened to the stored six columns, id kept."""
    return P.flatten(P.distinct_posts(tables.posts(spark, tables_dir)), keep_id=True)


POST_FLATTEN_SQL = """
SELECT DISTINCT id, "user".name AS user_name, "user".location AS user_location,
       "user".verified AS user_verified, created_at AS date, text, source
FROM posts
"""


def post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct post's hashtag texts, in order."""
    posts = P.distinct_posts(tables.posts(spark, tables_dir))
    return posts.select("id", P.hashtag_texts().alias("hashtags"))


POST_HASHTAGS_SQL = """
SELECT DISTINCT id, list_transform(entities.hashtags, lambda h: h.text) AS hashtags FROM posts
"""


def hashtag_counts_of_matches(
    spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, lang: str = DEFAULT_LANG
) -> DataFrame:
    """Lower-cased hashtags among the posts matching a term, with the posts carrying each."""
    return P.hashtag_counts(P.search(tables.posts(spark, tables_dir), term, lang))


HASHTAG_COUNTS_OF_MATCHES_SQL = f"""
WITH m AS (SELECT DISTINCT id, entities FROM posts
           WHERE lang = 'pt' AND {_duck_match("'CABELOSLoja'", "text")}),
t AS (SELECT DISTINCT id, lower(unnest(entities.hashtags).text) AS hashtag FROM m)
SELECT hashtag, count(*) AS posts FROM t WHERE hashtag IS NOT NULL AND hashtag <> '' GROUP BY hashtag
"""


def line_mentions_all_lines(
    spark: SparkSession,
    tables_dir: str,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
) -> DataFrame:
    """For every raw line name of the sales, its search term and the posts matching it."""
    sales = tables.sales(spark, tables_dir)
    lines = sales.where(F.col("LINHA").isNotNull()).select("LINHA").distinct()
    terms = P.terms_for(lines, "LINHA", suffix, separator).checkpoint()
    hits = P.search_many(tables.posts(spark, tables_dir), terms, lang, keep=())
    counts = hits.groupBy("LINHA").agg(F.count(F.lit(1)).alias("posts"))
    return terms.join(counts, "LINHA", "left").select(
        "LINHA", "term", F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts")
    )


LINE_MENTIONS_ALL_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT LINHA, LINHA || 'Loja' AS term FROM vendas WHERE LINHA IS NOT NULL),
p AS (SELECT DISTINCT id, text FROM posts WHERE lang = 'pt')
SELECT l.LINHA, l.term,
       (SELECT count(DISTINCT p.id) FROM p
        WHERE {_duck_match("l.term", "p.text")}) AS posts
FROM l
"""


def line_month_sales_and_mentions(
    spark: SparkSession,
    tables_dir: str,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
) -> DataFrame:
    """Monthly units of each line beside the posts mentioning it that month.

    Only months in which at least one post was created are kept.
    """
    sales = tables.sales(spark, tables_dir)
    posts = tables.posts(spark, tables_dir)
    summary = consolidate.units_by_line_month(sales, sort=False).where(
        F.col("LINHA").isNotNull() & F.col("ANO").isNotNull() & F.col("MES").isNotNull()
    )
    post_months = posts.select(year_of("created_at").alias("ANO"), month_of("created_at").alias("MES")).distinct()
    rows = summary.join(post_months, ["ANO", "MES"], "left_semi").checkpoint()
    terms = P.terms_for(rows.select("LINHA").distinct(), "LINHA", suffix, separator)
    hits = P.search_many(posts, terms, lang)
    mentions = hits.groupBy(
        "LINHA", year_of("created_at").alias("ANO"), month_of("created_at").alias("MES")
    ).agg(F.count(F.lit(1)).alias("mentions"))
    return rows.join(mentions, ["LINHA", "ANO", "MES"], "left").select(
        "LINHA", "ANO", "MES", "QTD_VENDA", F.coalesce(F.col("mentions"), F.lit(0)).cast("bigint").alias("mentions")
    )


LINE_MONTH_SALES_AND_MENTIONS_SQL = f"""
WITH s AS (
  SELECT LINHA, CAST(year(DATA_VENDA) AS INTEGER) AS ANO, CAST(month(DATA_VENDA) AS INTEGER) AS MES,
         CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
  FROM vendas WHERE LINHA IS NOT NULL AND DATA_VENDA IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT id, created_at, text FROM posts WHERE lang = 'pt')
SELECT s.LINHA, s.ANO, s.MES, s.QTD_VENDA,
       (SELECT count(DISTINCT p.id) FROM p
        WHERE year(p.created_at) = s.ANO AND month(p.created_at) = s.MES
          AND {_duck_match("s.LINHA || 'Loja'", "p.text")}) AS mentions
FROM s
WHERE EXISTS (SELECT 1 FROM posts q WHERE year(q.created_at) = s.ANO AND month(q.created_at) = s.MES)
"""


def _top_line(spark: SparkSession, tables_dir: str, year: int, month: int) -> DataFrame:
    month_sales = consolidate.month_rows(tables.sales(spark, tables_dir), year, month)
    summary = consolidate.units_by_line_month(month_sales, sort=False)
    return ranking.top_of_month(summary, year, month, "LINHA")


def post_search_newest(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
    n: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The ``n`` newest posts matching the search term of the month's top line."""
    top = _top_line(spark, tables_dir, year, month)
    hits = P.top_line_matches(top, tables.posts(spark, tables_dir), suffix, separator, lang)
    matches = hits.select("id", "created_at").dropDuplicates(["id"])
    return P.newest(matches, n).select("rank", "id", "created_at")


POST_SEARCH_NEWEST_SQL = f"""
WITH top AS ({TOP_LINE_OF_MONTH_SQL}),
m AS (SELECT DISTINCT p.id, p.created_at FROM posts p, top
      WHERE p.lang = 'pt' AND {_duck_match("top.LINHA || 'Loja'", "p.text")})
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, created_at
FROM m QUALIFY rank <= 50
"""


def post_full_text_carry_forward(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
    n: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The newest matches of the month's top line, each with a full text carried forward."""
    ranked = post_search_newest(spark, tables_dir, year, month, suffix, separator, lang, n)
    return P.carry_forward_full_text(ranked, tables.post_texts(spark, tables_dir))


POST_FULL_TEXT_CARRY_FORWARD_SQL = f"""
WITH r AS ({POST_SEARCH_NEWEST_SQL}),
j AS (SELECT r.rank, r.id, t.full_text FROM r LEFT JOIN post_texts t ON r.id = t.id)
SELECT rank, id,
       coalesce(full_text, last_value(full_text IGNORE NULLS) OVER (
         ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS text
FROM j
"""


def top_line_posts_every_month(
    spark: SparkSession,
    tables_dir: str,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
    n: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The ``n`` newest posts about every month's best-selling line.

    Months sharing a top line share its search, so posts are matched once per
    distinct line and the per-line top ``n`` is joined back to the months.
    """
    summary = consolidate.units_by_line_month(tables.sales(spark, tables_dir), sort=False)
    tops = small_side(ranking.top_per_month(summary, "LINHA").select("ANO", "MES", "LINHA"))
    terms = P.terms_for(tops.select("LINHA").distinct(), "LINHA", suffix, separator)
    hits = P.search_many(tables.posts(spark, tables_dir), terms, lang)
    best = P.newest_per_group(hits.select("LINHA", "id", "created_at"), ["LINHA"], n)
    return tops.join(best, "LINHA").select("ANO", "MES", "LINHA", "rank", "id")


TOP_LINE_POSTS_EVERY_MONTH_SQL = f"""
WITH tops AS ({TOP_LINE_EVERY_MONTH_SQL}),
terms AS (SELECT DISTINCT LINHA FROM tops),
m AS (SELECT DISTINCT t.LINHA, p.id, p.created_at FROM posts p JOIN terms t
      ON p.lang = 'pt' AND {_duck_match("t.LINHA || 'Loja'", "p.text")}),
r AS (SELECT LINHA, id, CAST(row_number() OVER (PARTITION BY LINHA ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank
      FROM m QUALIFY rank <= 50)
SELECT tops.ANO, tops.MES, tops.LINHA, r.rank, r.id FROM tops JOIN r ON tops.LINHA = r.LINHA
"""


# The stored rows of one post collection with the default parameters.
COLLECT_TOP_LINE_POSTS_SQL = f"""
WITH r AS ({POST_SEARCH_NEWEST_SQL}),
p AS (SELECT DISTINCT id, "user" AS u, created_at, text, source FROM posts)
SELECT p.u.name AS user_name, p.u.location AS user_location, p.u.verified AS user_verified,
       p.created_at AS date, coalesce(t.full_text, p.text) AS text, p.source
FROM r JOIN p ON r.id = p.id LEFT JOIN post_texts t ON t.id = r.id
"""


def posts_by_month_and_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per creation month and language (NULL language included)."""
    posts = tables.posts(spark, tables_dir).select("id", "created_at", "lang").dropDuplicates(["id"])
    return posts.groupBy(
        year_of("created_at").alias("ANO"), month_of("created_at").alias("MES"), "lang"
    ).agg(F.count(F.lit(1)).alias("posts"))


POSTS_BY_MONTH_AND_LANG_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS ANO, CAST(month(created_at) AS INTEGER) AS MES, lang, count(*) AS posts
FROM (SELECT DISTINCT id, created_at, lang FROM posts) GROUP BY 1, 2, 3
"""


def newest_posts_per_line(
    spark: SparkSession,
    tables_dir: str,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
    n: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The ``n`` newest posts mentioning every raw line name of the sales, ranked per line.

    Lines are matched in one pass (word equi-join against all line terms) and
    capped per line with a group limit applied before the shuffle.
    """
    sales = tables.sales(spark, tables_dir)
    lines = sales.where(F.col("LINHA").isNotNull()).select("LINHA").distinct()
    terms = P.terms_for(lines, "LINHA", suffix, separator)
    hits = P.search_many(tables.posts(spark, tables_dir), terms, lang)
    best = P.newest_per_group(hits.select("LINHA", "id", "created_at"), ["LINHA"], n)
    return best.select("LINHA", "rank", "id", "created_at")


NEWEST_POSTS_PER_LINE_SQL = f"""
WITH terms AS (SELECT DISTINCT LINHA FROM vendas WHERE LINHA IS NOT NULL),
m AS (SELECT DISTINCT t.LINHA, p.id, p.created_at FROM posts p JOIN terms t
      ON p.lang = 'pt' AND {_duck_match("t.LINHA || 'Loja'", "p.text")})
SELECT LINHA, CAST(row_number() OVER (PARTITION BY LINHA ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
       id, created_at
FROM m QUALIFY rank <= 50
"""


def line_post_words(
    spark: SparkSession,
    tables_dir: str,
    suffix: str = DEFAULT_SUFFIX,
    separator: str = DEFAULT_SEPARATOR,
    lang: str = DEFAULT_LANG,
) -> DataFrame:
    """What people write about each product line: words of its posts and their lift."""
    lines = tables.sales(spark, tables_dir).where(F.col("LINHA").isNotNull())
    terms = P.terms_for(lines.select(F.lower("LINHA").alias("LINHA")).distinct(), "LINHA", suffix, separator)
    return P.typical_words(tables.posts(spark, tables_dir), tables.post_texts(spark, tables_dir), terms, lang)


LINE_POST_WORDS_SQL = f"""
WITH l AS (SELECT DISTINCT lower(LINHA) AS LINHA FROM vendas WHERE LINHA IS NOT NULL),
p AS (SELECT DISTINCT id, text FROM posts WHERE lang = 'pt'),
m AS (SELECT l.LINHA, p.id FROM l JOIN p ON {_duck_match("l.LINHA || 'Loja'", "p.text")}),
w AS (SELECT DISTINCT p.id, unnest({_duck_words("coalesce(t.full_text, p.text)")}) AS word
      FROM p LEFT JOIN post_texts t ON p.id = t.id),
a AS (SELECT word, count(*) / (SELECT count(*) FROM p) AS share FROM w GROUP BY word),
n AS (SELECT LINHA, count(*) AS line_posts FROM m GROUP BY LINHA)
SELECT LINHA, word, count(*) AS posts, any_value(line_posts) AS line_posts,
       count(*) / any_value(line_posts) / any_value(share) AS lift
FROM m JOIN w USING (id) JOIN n USING (LINHA) JOIN a USING (word)
WHERE NOT list_contains({_duck_words("LINHA || 'Loja'")}, word)
GROUP BY LINHA, word
"""
