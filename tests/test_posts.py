"""Post search, full text, carry-forward and hashtags on the golden posts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import fixtures
from varejo.operators import posts as P


def test_search_glued_term(spark):
    got = {r.id for r in P.search_ids(fixtures.posts(spark), "CABELOSLoja", "pt").collect()}
    assert got == {5, 4}


def test_search_with_space_separator(spark):
    got = {r.id for r in P.search_ids(fixtures.posts(spark), "CABELOS Loja", "pt").collect()}
    assert got == {2}


def test_search_term_without_words_matches_nothing(spark):
    assert P.search_ids(fixtures.posts(spark), "  #!  ", "pt").count() == 0


def test_search_ignores_case_but_not_accents(spark):
    rows = [fixtures.post(9, "2020-01-09 10:00:00", "pt", "Loção LOJA", "u", None, False, [])]
    posts = fixtures.posts(spark, rows)
    assert P.search_ids(posts, "loção loja", "pt").count() == 1
    assert P.search_ids(posts, "locao loja", "pt").count() == 0


def test_search_many_equals_single_searches(spark):
    posts = fixtures.posts(spark)
    terms = spark.createDataFrame([("a", "CABELOSLoja"), ("b", "CABELOS Loja"), ("c", "x")], "k string, term string")
    got = {(r.k, r.id) for r in P.search_many(posts, terms, "pt").collect()}
    assert got == {("a", 5), ("a", 4), ("b", 2)}


def test_full_text_falls_back_to_own_text(spark):
    hits = fixtures.posts(spark).where(F.col("id").isin(5, 4))
    got = {r.id: (r.text, r.from_lookup) for r in P.with_full_text(hits, fixtures.post_texts(spark)).collect()}
    assert got == {5: ("Amei #CabelosLoja demais", True), 4: ("cabelosloja chegou", False)}


def test_carry_forward_reuses_earlier_full_text(spark):
    matches = P.search_ids(fixtures.posts(spark), "CABELOSLoja", "pt")
    ranked = P.newest(matches, 50)
    got = [(r.rank, r.id, r.text) for r in P.carry_forward_full_text(ranked, fixtures.post_texts(spark)).orderBy("rank").collect()]
    assert got == [(1, 5, "Amei #CabelosLoja demais"), (2, 4, "Amei #CabelosLoja demais")]


def test_carry_forward_leading_miss_is_null(spark):
    matches = P.search_ids(fixtures.posts(spark), "CABELOSLoja", "pt")
    ranked = P.newest(matches, 50)
    texts = fixtures.post_texts(spark, [(4, "quatro")])
    got = [(r.id, r.text) for r in P.carry_forward_full_text(ranked, texts).orderBy("rank").collect()]
    assert got == [(5, None), (4, "quatro")]


def test_hashtags_keep_order_and_nulls(spark):
    got = {r.id: r.hashtags for r in fixtures.posts(spark).select("id", P.hashtag_texts().alias("hashtags")).collect()}
    assert got[5] == ["CabelosLoja"] and got[4] == [] and got[1] is None


def test_newest_takes_latest_then_larger_id(spark):
    same = "2020-01-01 00:00:00"
    rows = [fixtures.post(i, same if i < 3 else f"2020-01-0{i} 00:00:00", "pt", "x", "u", None, False, []) for i in range(1, 6)]
    posts = fixtures.posts(spark, rows).select("id", "created_at")
    got = [(r.rank, r.id) for r in P.newest(posts, 4).orderBy("rank").collect()]
    assert got == [(1, 5), (2, 4), (3, 3), (4, 2)]


def test_collection_is_flat_and_empty_when_no_line(spark):
    top = spark.createDataFrame([], "LINHA string, ANO int, MES int, QTD_VENDA bigint")
    rows = P.collected_rows(top, fixtures.posts(spark), fixtures.post_texts(spark), "Loja", "", "pt", 50)
    assert rows.columns == ["user_name", "user_location", "user_verified", "date", "text", "source"]
    assert rows.count() == 0


def test_collection_of_golden_posts(spark):
    top = spark.createDataFrame([("CABELOS", 2019, 12, 17)], "LINHA string, ANO int, MES int, QTD_VENDA bigint")
    # Copies of a post count once.
    posts = fixtures.posts(spark).unionByName(fixtures.posts(spark))
    rows = P.collected_rows(top, posts, fixtures.post_texts(spark), "Loja", "", "pt", 50).collect()
    assert sorted((r.user_name, r.text, r.user_location) for r in rows) == [
        ("u4", "cabelosloja chegou", None),
        ("u5", "Amei #CabelosLoja demais", "Recife"),
    ]


def test_hashtag_counts_lower_case_once_per_post(spark):
    rows = [
        fixtures.post(1, "2020-01-01 00:00:00", "pt", "a", "u", None, False, ["Promo", "PROMO", "", None]),
        fixtures.post(2, "2020-01-02 00:00:00", "pt", "b", "u", None, False, ["promo", "Natal"]),
        fixtures.post(3, "2020-01-03 00:00:00", "pt", "c", "u", None, False, None),
    ]
    got = {r.hashtag: r.posts for r in P.hashtag_counts(fixtures.posts(spark, rows)).collect()}
    assert got == {"promo": 2, "natal": 1}
