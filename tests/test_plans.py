"""Physical plan checks: pushdown, pruning, top-k, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from varejo.operators import posts
from varejo.plans import posts as post_plans
from varejo.plans import sales as sales_plans
from varejo.sources import tables


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


plan = formatted


def test_month_filter_reaches_the_scan(spark, sf001):
    text = formatted(sales_plans.sales_month_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(DATA_VENDA), GreaterThanOrEqual(DATA_VENDA" in text


def test_summary_reads_only_its_columns(spark, sf001):
    text = formatted(sales_plans.sales_by_line_month(spark, sf001))
    assert "ReadSchema: struct<LINHA:string,DATA_VENDA:timestamp_ntz,QTD_VENDA:bigint>" in text
    assert "HashAggregate" in text and "partial_sum" in text


def test_top_line_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(sales_plans.top_line_of_month(spark, sf001))


def test_language_filter_reaches_post_scan(spark, sf001):
    text = formatted(post_plans.post_search(spark, sf001))
    assert "EqualTo(lang,pt)" in text


def test_top_n_per_line_limits_before_the_shuffle(spark, sf001):
    text = formatted(post_plans.top_line_posts_every_month(spark, sf001))
    assert "WindowGroupLimit" in text


def test_all_summaries_scan_the_facts_once(spark, sf001):
    from varejo.operators import consolidate

    text = formatted(consolidate.all_summaries(tables.sales(spark, sf001)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "Expand" in text


def test_texts_of_a_few_posts_do_not_shuffle_the_lookup(spark, sf001):
    few = tables.posts(spark, sf001).select("id", "text").limit(50).checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = formatted(posts.with_full_text(few, posts.texts_of_few(few, tables.post_texts(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text


def test_newest_posts_are_a_top_k_over_a_broadcast_term(spark, sf001):
    text = formatted(post_plans.post_search_newest(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "BroadcastNestedLoopJoin LeftSemi BuildRight" in text


def test_many_term_search_broadcasts_the_terms(spark, sf001):
    text = formatted(post_plans.line_mentions_all_lines(spark, sf001))
    assert "BroadcastHashJoin Inner BuildRight" in text


def test_top_line_of_month_reads_only_the_month(spark, sf001):
    text = formatted(sales_plans.top_line_of_month(spark, sf001))
    assert "GreaterThanOrEqual(DATA_VENDA,2019-12-01T00:00)" in text


def test_incremental_refresh_prunes_by_load_time(spark, sf001):
    from varejo.jobs import merge
    from varejo.jobs.workspace import Workspace

    ws = Workspace(spark, "t_prune")
    sales = tables.sales(spark, sf001)
    merge.refresh_line_month_incremental(sales, ws.table("lm"), ws.table("state"), "2020-01-01 00:00:00+00:00")
    text = formatted(merge.rows_loaded_since_last_run(sales, ws.table("state"), "2020-02-01 00:00:00+00:00"))
    assert "GreaterThanOrEqual(loaded_at" in text and "LessThan(loaded_at" in text
