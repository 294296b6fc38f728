"""Property tests: summary invariants over generated sale rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from varejo import schemas
from varejo.operators import consolidate

# Name variants of two brands and lines: case, accents, trailing space.
BRANDS = ["CÉU ANIL", "Céu Anil", "CEU ANIL ", "FLOR DE MAIO", None]
LINES = ["CABELOS", "Cabelos", "PERFUMARIA", None]

sale_rows = st.lists(
    st.tuples(
        st.sampled_from(BRANDS),
        st.sampled_from(LINES),
        st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2017, 1, 1), max_value=dt.datetime(2020, 12, 31, 23, 59, 59))),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=2**40)),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=sale_rows)
def test_summaries_agree(spark, rows):
    loaded = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, m, 1, ln, d, q, "f", loaded) for m, ln, d, q in rows], schemas.FACT)
    facts_total = sum(q for *_, q in rows if q is not None) if any(r[3] is not None for r in rows) else None
    stacked = consolidate.all_summaries(df).groupBy("summary").agg(F.sum("QTD_VENDA").alias("t")).collect()
    assert {r.summary: r.t for r in stacked} == {name: facts_total for name in consolidate.SUMMARY_KEYS}
    exact = consolidate.units_by_collated(df, ("LINHA", "ANO", "MES"), ("LINHA",))
    assert exact.agg(F.sum("QTD_VENDA")).first()[0] == facts_total
    ym = {(r.ANO, r.MES): r.QTD_VENDA for r in consolidate.units_by_month(df, False).collect()}
    lm = consolidate.units_by_line_month(df, False).groupBy("ANO", "MES").agg(F.sum("QTD_VENDA").alias("q"))
    assert {(r.ANO, r.MES): r.q for r in lm.collect()} == ym


# Pieces of post text: words in several cases and accents, glued store words,
# underscores, digits, punctuation, emoji and decomposed accents.
PIECES = ["Cabelos", "CABELOS", "cabelos", "Loja", "CabelosLoja", "#CabelosLoja", "cabelos_loja", "meuscabelosloja",
          "Loção", "Loção", "2019", "!", " ", "  ", "-", "\U0001F600", "@CabelosLoja", "é", "É"]


def _words(text: str) -> list[str]:
    import regex

    return [w for w in regex.split(r"[^\p{L}\p{N}_]+", text.lower()) if w]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    texts=st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=1, max_size=20),
    term=st.lists(st.sampled_from(PIECES), max_size=4).map("".join),
)
def test_word_rule_matches_brute_force(spark, texts, term):
    from varejo.functions.text import contains_all_words, words

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id for r in df.where(contains_all_words(words("text"), words(F.lit(term)))).collect()}
    term_words = _words(term)
    want = {i for i, t in enumerate(texts) if term_words and set(term_words) <= set(_words(t))}
    assert got == want
