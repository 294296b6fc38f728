"""Post search, full-text lookup and flattening.

Matching rule: a post matches a term when its ``lang`` equals the language
exactly and every word of the term is among the words of its text, where words
are the lower-cased runs of Unicode letters, digits and underscores.  A term
with no words matches nothing.  Posts that share an id are copies of one post and
count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varejo.functions.text import contains_all_words, search_term, words
from varejo.operators.joins import small_side

# The six stored columns of a collected post.
COLLECTED_COLUMNS = ("user_name", "user_location", "user_verified", "date", "text", "source")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id (rows sharing an id are copies)."""
    return posts.dropDuplicates(["id"])


def in_language(posts: DataFrame, lang: str) -> DataFrame:
    """Posts whose language code equals ``lang`` exactly; NULL never matches."""
    return posts.where(F.col("lang") == F.lit(lang))


def search(posts: DataFrame, term: str | Column, lang: str) -> DataFrame:
    """Posts in ``lang`` containing every word of one term (repeats not removed)."""
    t = F.lit(term) if isinstance(term, str) else term
    return in_language(posts, lang).where(contains_all_words(words("text"), words(t)))


def search_ids(posts: DataFrame, term: str, lang: str) -> DataFrame:
    """Distinct matching posts of one term: ``id``, ``created_at``."""
    return search(posts, term, lang).select("id", "created_at").dropDuplicates(["id"])


def terms_for(names: DataFrame, key: str, suffix: str, separator: str = "") -> DataFrame:
    """Add the search term of each name: the name, the separator and the suffix."""
    return names.withColumn("term", search_term(key, suffix, separator))


def search_many(posts: DataFrame, terms: DataFrame, lang: str, keep: Sequence[str] = ("created_at",)) -> DataFrame:
    """Match posts against many terms at once: one row per distinct (term row, post id).

    The result is unique on (term row, id): counting its rows per term counts
    distinct posts.

    Rather than testing every post against every term, posts and terms are joined on one
    word: the term's longest, which few posts have (a line's name glued to the store
    suffix, say).  The term's other words are tested on the joined row.  The term side (one
    row per line or month) is materialised once and broadcast when its size is proven
    small, else joined with a shuffle.
    """
    term_words = F.array_distinct(words("term"))
    by_length = F.transform(term_words, lambda word: F.struct(F.length(word).alias("length"), word.alias("word")))
    rarest = small_side(terms.select("*", term_words.alias("_needed"), F.array_max(by_length)["word"].alias("_word")))
    posts = in_language(posts, lang).select("id", *keep, words("text").alias("_said"))
    said = posts.select("*", F.explode(F.array_distinct("_said")).alias("_word"))
    hits = said.join(rarest, "_word").where(F.size(F.array_except("_needed", "_said")) == 0)
    return hits.select(*terms.columns, "id", *keep).distinct()


def newest(matches: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest posts (by ``created_at``, ties by larger id) numbered from 1.

    Planned as a top-k: each partition keeps its best ``n`` before one small merge.
    """
    top = matches.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(n)
    # At most n rows remain, so numbering them in one window is bounded.
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def newest_per_group(matches: DataFrame, group: Sequence[str], n: int) -> DataFrame:
    """The ``n`` newest posts of every group, numbered from 1 within the group.

    ``row_number() <= n`` lets Spark insert a partial per-partition group limit
    before the shuffle, so even a group holding most posts sends at most ``n``
    rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    ranked = matches.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def with_full_text(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each post's text by its full text when the lookup has one.

    ``from_lookup`` tells which text was used.  ``texts`` is unique on id, so the
    left join never multiplies rows.
    """
    lookup = texts.select("id", F.col("full_text").alias("_full_text"))
    joined = hits.join(lookup, "id", "left")
    return joined.withColumn("from_lookup", F.col("_full_text").isNotNull()).withColumn(
        "text", F.coalesce(F.col("_full_text"), F.col("text"))
    ).drop("_full_text")


def texts_of_few(few: DataFrame, texts: DataFrame) -> DataFrame:
    """The lookup rows of a capped top-n, so that the whole lookup is scanned but not shuffled.

    Both broadcasts hold at most one row per post of ``few``.
    """
    return F.broadcast(texts.join(F.broadcast(few.select("id")), "id", "left_semi"))


def carry_forward_full_text(ranked: DataFrame, texts: DataFrame) -> DataFrame:
    """Full text of each ranked post, or else the nearest earlier post's full text.

    For collections whose stored texts must line up with earlier runs that
    kept the last fetched text when a lookup failed: a post without a lookup
    reuses the full text of the closest lower-ranked post that has one, and gets
    NULL when none does.  The input is a
    capped top-n, so the single ordered window is bounded by n rows.
    """
    ranked = ranked.checkpoint()
    lookup = texts_of_few(ranked, texts).select("id", "full_text")
    joined = ranked.join(lookup, "id", "left")
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last("full_text", ignorenulls=True).over(w)
    return joined.select("rank", "id", F.coalesce(F.col("full_text"), earlier).alias("text"))


def flatten(posts: DataFrame, keep_id: bool = False, hashtags: bool = False) -> DataFrame:
    """Flatten nested posts to the stored shape: author fields, date, text, source.

    An empty location stays empty; a NULL author or field gives NULL.
    """
    cols = [
        F.col("user.name").alias("user_name"),
        F.col("user.location").alias("user_location"),
        F.col("user.verified").alias("user_verified"),
        F.col("created_at").alias("date"),
        F.col("text"),
        F.col("source"),
    ]
    if keep_id:
        cols.insert(0, F.col("id"))
    if hashtags:
        cols.append(hashtag_texts().alias("hashtags"))
    return posts.select(*cols)


def hashtag_texts() -> Column:
    """Hashtag texts of a post in stored order, repeats and case kept.

    NULL when the entities or the list are NULL; a NULL text gives a NULL element.
    """
    return F.col("entities.hashtags.text")


def post_hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Distinct (post id, lower-cased hashtag) pairs; NULL or empty texts dropped."""
    tags = posts.select("id", F.explode(hashtag_texts()).alias("_tag"))
    return (
        tags.select("id", F.lower(F.col("_tag")).alias("hashtag"))
        .where(F.col("hashtag").isNotNull() & (F.col("hashtag") != F.lit("")))
        .distinct()
    )


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Number of distinct posts carrying each lower-cased hashtag."""
    return post_hashtag_pairs(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))


def top_line_matches(top_line: DataFrame, posts: DataFrame, suffix: str, separator: str, lang: str) -> DataFrame:
    """Posts in ``lang`` matching the search term of a top line (repeats not removed).

    ``top_line`` has at most one row (it is a top-1), so broadcasting its term to
    the post scan is bounded; the semi-join tests each post once.
    """
    term = F.broadcast(top_line.select(search_term("LINHA", suffix, separator).alias("term")).limit(1))
    return in_language(posts, lang).join(term, contains_all_words(words("text"), words("term")), "left_semi")


def collected_rows(
    top_line: DataFrame,
    posts: DataFrame,
    texts: DataFrame,
    suffix: str,
    separator: str,
    lang: str,
    limit: int,
) -> DataFrame:
    """The post collection: newest matching posts of the top line, full text, flat.

    Posts are matched, de-duplicated by id, capped at
    the ``limit`` newest, given their full text (or their own text when the lookup
    has none) and flattened to the six stored columns.
    """
    hits = top_line_matches(top_line, posts, suffix, separator, lang)
    # Flatten before removing copies, so the de-duplication moves six flat columns
    # instead of nested structs.
    flat = flatten(hits, keep_id=True).withColumnRenamed("date", "created_at").dropDuplicates(["id"])
    taken = newest(flat, limit).checkpoint()
    full = with_full_text(taken, texts_of_few(taken, texts))
    return full.select(
        "user_name", "user_location", "user_verified", F.col("created_at").alias("date"), "text", "source"
    )


def typical_words(posts: DataFrame, texts: DataFrame, terms: DataFrame, lang: str) -> DataFrame:
    """Words of the posts that match each line's term, and how typical of the line they are.

    ``terms`` has one row per ``LINHA`` with its ``term``.  ``lift`` divides a word's share of
    the line's posts by its share of all posts in the language.  The words of the term itself
    are left out.
    """
    matches = search_many(posts, terms, lang, keep=()).select("LINHA", "term", "id").checkpoint()
    said = with_full_text(distinct_posts(in_language(posts, lang).select("id", "text")), texts)
    said = said.select("id", F.array_distinct(words("text")).alias("words")).checkpoint()
    everywhere = said.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("all"))
    line_posts = matches.groupBy("LINHA").agg(F.count(F.lit(1)).alias("line_posts"))
    own = F.array_except("words", words("term"))
    counts = matches.join(said, "id").select("LINHA", F.explode(own).alias("word"))
    counts = counts.groupBy("LINHA", "word").agg(F.count(F.lit(1)).alias("posts"))
    share = F.col("all") / F.lit(said.count())
    return counts.join(line_posts, "LINHA").join(everywhere, "word").select(
        "LINHA", "word", "posts", "line_posts", (F.col("posts") / F.col("line_posts") / share).alias("lift")
    )
