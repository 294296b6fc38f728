"""Jobs that write: refresh modes, snapshots, lifecycle, merges and resumable ingest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import fixtures
from tests.conftest import rows_of
from varejo import schemas
from varejo.jobs import archive, corrections, daily, erasure, lifecycle, merge, refresh, repair, store, tasks
from varejo.jobs.workspace import Workspace
from varejo.operators import consolidate, ranking
from varejo.sources import tables


def test_append_twice_keeps_two_copies(spark):
    ws = Workspace(spark, "t_append")
    sales = fixtures.sales(spark)
    for _ in range(2):
        refresh.refresh_summary(sales, "line_month", ws.table("lm"), "append")
    stored = spark.table(ws.table("lm"))
    assert stored.count() == 12
    # The top line reads the largest single stored row, never a sum of snapshots.
    assert rows_of(ranking.top_of_month(stored, 2019, 12)) == [("CABELOS", 2019, 12, 17)]


def test_overwrite_is_idempotent_and_survives_a_failed_run(spark):
    ws = Workspace(spark, "t_overwrite")
    sales = fixtures.sales(spark)
    refresh.refresh_summary(sales, "line_month", ws.table("lm"), "overwrite")
    broken = sales.withColumn("QTD_VENDA", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception):
        refresh.refresh_summary(broken, "line_month", ws.table("lm"), "overwrite")
    assert spark.table(ws.table("lm")).count() == 6
    refresh.refresh_summary(sales, "line_month", ws.table("lm"), "overwrite")
    assert sorted(rows_of(spark.table(ws.table("lm"))), key=repr) == sorted(
        rows_of(consolidate.units_by_line_month(sales, False)), key=repr
    )


def test_refresh_all_reads_once_and_writes_four_tables(spark):
    ws = Workspace(spark, "t_all")
    sales = fixtures.sales(spark)
    targets = {name: ws.table(name) for name in consolidate.SUMMARY_KEYS}
    refresh.refresh_all(sales, targets)
    for name, table in targets.items():
        assert sorted(rows_of(spark.table(table)), key=repr) == sorted(
            rows_of(consolidate.summary(sales, name, False)), key=repr
        )


def test_dated_snapshots_replace_only_their_date(spark):
    ws = Workspace(spark, "t_dated")
    sales = fixtures.sales(spark)
    for day in ("2021-01-01", "2021-01-02", "2021-01-01"):
        refresh.refresh_dated_snapshot(sales, "line_month", ws.table("snap"), day)
    counts = {str(r.run_date): r["count"] for r in spark.table(ws.table("snap")).groupBy("run_date").count().collect()}
    assert counts == {"2021-01-01": 6, "2021-01-02": 6}


def test_lifecycle(spark, sf001):
    ws = Workspace(spark, "t_life")
    fact = tables.sales(spark, sf001).schema
    created = lifecycle.create_tables(spark, f"`{ws.database}`", fact)
    desc = lifecycle.describe(spark, created)
    got = {(r.table_name, r.position): (r.column_name, r.data_type, r.nullable) for r in desc.collect()}
    assert len(got) == 20
    assert got[("sales", 5)] == ("DATA_VENDA", "timestamp_ntz", True)
    assert got[("sales_consolidated_linha_ano_mes", 4)] == ("QTD_VENDA", "bigint", True)
    assert all(spark.table(t).count() == 0 for t in created)
    with pytest.raises(Exception):
        lifecycle.create_tables(spark, f"`{ws.database}`", fact)
    lifecycle.drop_table(spark, created[0])
    lifecycle.drop_table(spark, created[0])
    assert not store.exists(spark, created[0])


def test_post_merge_is_idempotent(spark):
    ws = Workspace(spark, "t_merge")
    posts = fixtures.posts(spark)
    first, second = posts.where(F.col("id") <= 3), posts.where(F.col("id") >= 3)
    later = second.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "text", F.concat(F.col("text"), F.lit(" (editado)"))
    )
    merge.merge_posts(first, ws.table("posts"))
    merge.merge_posts(later, ws.table("posts"))
    merge.merge_posts(later, ws.table("posts"))
    merge.merge_posts(first, ws.table("posts"))
    got = {r.id: r.text for r in spark.table(ws.table("posts")).collect()}
    assert len(got) == 5
    assert got[3].endswith("(editado)") and not got[1].endswith("(editado)")


def test_incremental_summary_equals_full_refresh(spark, odd):
    ws = Workspace(spark, "t_incr")
    sales = tables.sales(spark, odd)
    for until in ("2018-01-01 00:00:00+00:00", "2019-06-01 00:00:00+00:00", "2019-06-01 00:00:00+00:00", "2100-01-01 00:00:00+00:00"):
        merge.refresh_line_month_incremental(sales, ws.table("lm"), ws.table("state"), until)
    got = sorted(rows_of(spark.table(ws.table("lm"))), key=repr)
    assert got == sorted(rows_of(consolidate.units_by_line_month(sales, False)), key=repr)


def test_archive_load_fails_on_a_file_of_another_schema(spark, tmp_path):
    bad = tmp_path / "posts"
    spark.createDataFrame([("x", "y")], "id string, created_at string").write.parquet(str(bad))
    ws = Workspace(spark, "t_archive")
    with pytest.raises(Exception) as err:
        archive.load_post_archive(spark, str(bad), ws.table("posts"))
    assert "part-" in str(err.value) or str(bad) in str(err.value)


def test_archive_json_round_trip(spark, tmp_path):
    posts = fixtures.posts(spark).drop("fetched_at")
    path = str(tmp_path / "archive")
    posts.write.json(path)
    ws = Workspace(spark, "t_json")
    loaded = archive.load_post_archive(spark, path, ws.table("posts"), fmt="json")
    assert loaded.schema == posts.schema
    assert sorted(rows_of(loaded), key=repr) == sorted(rows_of(posts), key=repr)


def test_daily_runs_load_every_workbook_once(spark, sf001):
    ws = Workspace(spark, "t_daily")
    run = dict(database=ws.database, month=11, limit=5)
    first = rows_of(tasks.daily_refresh_run(spark, sf001, run_id="monday", **run))
    facts = rows_of(spark.table(ws.table("sales")))
    assert len(first) <= 5
    again = rows_of(tasks.daily_refresh_run(spark, sf001, run_id="monday", **run))
    assert sorted(first, key=repr) == sorted(again, key=repr)
    assert spark.table(ws.table("twitter")).count() == len(first)
    tasks.daily_refresh_run(spark, sf001, run_id="tuesday", **run)
    assert sorted(rows_of(spark.table(ws.table("sales"))), key=repr) == sorted(facts, key=repr)
    history = {r["files_loaded"] > 0: r for r in daily.run_history(spark, ws).collect()}
    assert history[True]["rows_loaded"] == tasks.workbook_folder_ingest(spark, sf001).count()
    assert history[False]["rows_loaded"] == 0


def test_a_stopped_daily_load_is_finished_by_the_next_run(spark, sf001, monkeypatch):
    ws = Workspace(spark, "t_daily_stop")
    append = store.append

    def stop_after_the_write(df, table):
        if table == ws.table(daily.RUN_LOG) and df.first()["step"] == "load":
            raise KeyboardInterrupt
        append(df, table)

    with monkeypatch.context() as patch:
        patch.setattr(store, "append", stop_after_the_write)
        with pytest.raises(KeyboardInterrupt):
            tasks.daily_refresh_run(spark, sf001, database=ws.database, run_id="monday")
    tasks.daily_refresh_run(spark, sf001, database=ws.database, run_id="tuesday")
    loaded = spark.table(ws.table("sales")).where("load_batch <> 'initial'").count()
    assert loaded == tasks.workbook_folder_ingest(spark, sf001).count()


def test_a_daily_step_stopped_before_its_record_is_not_stored_twice(spark, sf001, monkeypatch):
    ws = Workspace(spark, "t_daily_record")
    run = dict(database=ws.database, run_id="monday")
    append, stopped = store.append, set()

    def stop_before_the_record(df, table):
        if table == ws.table(daily.RUN_LOG) and (name := df.first()["step"]) not in stopped:
            stopped.add(name)
            raise KeyboardInterrupt
        append(df, table)

    monkeypatch.setattr(store, "append", stop_before_the_record)
    for _ in range(8):  # plan, load, four summaries, collect, history
        with pytest.raises(KeyboardInterrupt):
            tasks.daily_refresh_run(spark, sf001, **run)
    posts = tasks.daily_refresh_run(spark, sf001, **run)
    assert len(stopped) == 8
    assert spark.table(ws.table("twitter")).count() == posts.count() > 0
    facts = spark.table(ws.table("sales"))
    for name, table in schemas.SUMMARY_TABLES.items():
        stored = spark.table(ws.table(table)).drop("run_id")
        assert sorted(rows_of(stored), key=repr) == sorted(rows_of(consolidate.summary(facts, name)), key=repr)
    assert daily.run_history(spark, ws).count() == 1


def test_erased_authors_leave_every_table_and_stay_out(spark):
    ws = Workspace(spark, "t_erasure")
    names = ["ana", "ana", "Ana", None, "rui"]  # made up for the test
    made = [fixtures.post(i, "2019-12-01 00:00:00", "pt", f"t{i}", n, None, True, None) for i, n in enumerate(names)]
    posts = fixtures.posts(spark, made)
    store.replace(posts, ws.table("posts"))
    store.replace(spark.createDataFrame([(0, "a"), (1, "b"), (4, "c"), (9, "d"), (None, "e")], "id long, full_text string"), ws.table("texts"))
    store.replace(spark.createDataFrame([("ana", "x"), (None, "y")], "user_name string, text string"), ws.table("collected"))
    where = [ws.table(t) for t in ("posts", "texts", "collected", "erased")]
    assert erasure.without_erased(posts, where[3]).count() == 5
    for _ in range(2):  # a second erasure removes nothing
        erasure.erase_authors(spark.createDataFrame([("ana",), (None,)], "user_name string"), *where)
        assert {r["id"] for r in spark.table(where[0]).collect()} == {2, 3, 4}
        assert {r["full_text"] for r in spark.table(where[1]).collect()} == {"c", "d", "e"}
        assert [r["text"] for r in spark.table(where[2]).collect()] == ["y"]
        assert spark.table(where[3]).count() == 1
    assert {r["id"] for r in erasure.without_erased(posts, where[3]).collect()} == {2, 3, 4}


def test_an_empty_rerun_of_a_date_removes_its_rows(spark):
    ws = Workspace(spark, "t_dated")
    sales = fixtures.sales(spark)
    for day in ("2021-01-01", "2021-01-02"):
        refresh.refresh_dated_snapshot(sales, "line_month", ws.table("dated"), day)
    refresh.refresh_dated_snapshot(sales.limit(0), "line_month", ws.table("dated"), "2021-01-01")
    assert [str(r[0]) for r in spark.table(ws.table("dated")).select("run_date").distinct().collect()] == ["2021-01-02"]


def test_post_archive_with_a_renamed_field_is_refused(spark, sf001, tmp_path):
    posts = tables.posts(spark, sf001).limit(5)
    posts.write.parquet(str(tmp_path / "posts" / "good"))
    posts.withColumnRenamed("lang", "language").coalesce(1).write.parquet(str(tmp_path / "posts" / "renamed"))
    table = Workspace(spark, "t_archive").table("posts")
    with pytest.raises(ValueError, match="renamed.*lang"):
        archive.load_post_archive(spark, str(tmp_path / "posts" / "*"), table)
    assert not store.exists(spark, table)
    assert archive.load_post_archive(spark, str(tmp_path / "posts" / "good"), table).count() == 5


def test_repairing_reloads_twice_removes_nothing_more(spark):
    ws = Workspace(spark, "t_repair")
    sales = fixtures.sales(spark)
    later = sales.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    targets = {"line_month": ws.table("lm")}
    once = repair.repair_reloads(sales.unionByName(later), ws.table("f"), ws.table("removed"), targets)
    assert sorted(rows_of(once), key=repr) == sorted(rows_of(sales), key=repr)
    assert spark.table(ws.table("removed")).count() == sales.count()
    twice = repair.repair_reloads(once, ws.table("f"), ws.table("removed"), targets)
    assert sorted(rows_of(twice), key=repr) == sorted(rows_of(sales), key=repr)
    assert spark.table(ws.table("removed")).count() == sales.count()


def test_archiving_workbook_rows_again_adds_nothing(spark, sf001, tmp_path):
    location = str(tmp_path / "raw")
    first = tasks.raw_workbook_archive(spark, sf001, location).count()
    assert first == tables.workbook_rows(spark, sf001).count()
    assert tasks.raw_workbook_archive(spark, sf001, location).count() == first


def loaded_sales(spark, ws, rows):
    """A fact table with one partition per ``load_batch``, and the ledger of its workbooks."""
    schema = T.StructType([*schemas.INGESTED.fields, T.StructField("load_batch", T.StringType())])
    made = [(i, b, i, l, d and dt.datetime.fromisoformat(d), q, f, n, k) for i, (f, n, b, l, d, q, k) in enumerate(rows)]
    store.replace_partitions(spark.createDataFrame(made, schema), ws.table("f"), "load_batch")
    ledger = spark.table(ws.table("f")).selectExpr("source_file path", "load_batch", "current_timestamp() recorded_at", "true loaded")
    store.append(ledger.distinct(), ws.table("ledger"))


def delivery(spark, *rows):
    made = [(0, b, 0, l, d and dt.datetime.fromisoformat(d), q, f, n) for f, n, b, l, d, q in rows]
    return spark.createDataFrame(made, schemas.INGESTED)


SALES = [
    ("a.xlsx", 1, "A", "X", "2020-01-05", 10, "k1"), ("a.xlsx", 2, "A", "X", "2020-02-05", 20, "k1"),
    ("b.xlsx", 1, "B", "X", "2020-01-05", None, "k2"), ("b.xlsx", 2, None, "X", None, 5, "k2"),
    ("c.xlsx", 1, "A", "Y", "2020-01-07", 40, "k2"), ("d.xlsx", 1, "B", "Y", "2020-03-07", 7, "k3"), ("d.xlsx", 2, "B", "X", "2020-01-09", 3, "k3"),
]


@pytest.mark.parametrize("stop", [0, 1, 3, 4])
def test_corrected_summaries_equal_a_full_refresh_after_any_stop(spark, monkeypatch, stop):
    """The run breaks off at its n-th change of a table, before or after readers see it, and is repeated."""
    ws = Workspace(spark, "t_differences")
    loaded_sales(spark, ws, SALES)
    stored = {k: ws.table(t) for k, t in schemas.SUMMARY_TABLES.items()}
    corrections.store_counted_summaries(spark.table(ws.table("f")), stored)
    paths = spark.createDataFrame([("a.xlsx",), ("b.xlsx",), ("d.xlsx",)], "path string")
    rows = delivery(spark, ("a.xlsx", 2, "A", "X", "2020-02-05", 21), ("d.xlsx", 2, "B", "X", "2020-01-09", None), ("d.xlsx", 3, "C", "Z", "2020-04-01", 0))
    run = lambda: corrections.correct_sales("second", paths, rows, ws.table("f"), ws.table("ledger"), stored, ws.table("d"), ws.table("log"))

    changes = []
    for name in ("switch_partitions", "replace", "replace_partition"):
        def stopping(*args, original=getattr(store, name)):
            changes.append(name)
            if len(changes) == stop + 1:
                if stop % 2:
                    original(*args)
                raise RuntimeError("stopped")
            original(*args)

        monkeypatch.setattr(store, name, stopping)
    with pytest.raises(RuntimeError):
        run()
    run()
    run()
    for name, table in stored.items():
        want = consolidate.summary(spark.table(ws.table("f")), name, sort=False)
        assert sorted(map(str, rows_of(spark.table(table).select(*want.columns)))) == sorted(map(str, rows_of(want)))


def test_refresh_returns_the_snapshot_in_order(spark):
    ws = Workspace(spark, "t_order")
    sales = fixtures.sales(spark)
    got = rows_of(refresh.refresh_summary(sales, "brand_line", ws.table("bl"), "append"))
    assert got == rows_of(consolidate.units_by_brand_line(sales))


def test_overwrite_after_append_keeps_one_copy(spark):
    ws = Workspace(spark, "t_mixed")
    sales = fixtures.sales(spark)
    refresh.refresh_summary(sales, "year_month", ws.table("ym"), "append")
    refresh.refresh_summary(sales, "year_month", ws.table("ym"), "append")
    refresh.refresh_summary(sales, "year_month", ws.table("ym"), "overwrite")
    assert sorted(rows_of(spark.table(ws.table("ym"))), key=repr) == sorted(
        rows_of(consolidate.units_by_month(sales, False)), key=repr
    )


def test_namespace_can_become_current(spark):
    ws = Workspace(spark, "t_use")
    before = spark.catalog.currentDatabase()
    try:
        lifecycle.create_namespace(spark, f"{ws.database}_retail", ws.path("retail"), use=True)
        assert spark.catalog.currentDatabase() == f"{ws.database}_retail"
    finally:
        spark.catalog.setCurrentDatabase(before)


def test_incremental_summary_after_a_stop_before_the_switch(spark, odd, monkeypatch):
    ws = Workspace(spark, "t_incr_stop")
    sales = tables.sales(spark, odd)
    run = lambda until: merge.refresh_line_month_incremental(sales, ws.table("lm"), ws.table("state"), until)
    run("2019-01-01 00:00:00+00:00")
    whole = merge.store.replace

    def stopped(df, table, before_switch):
        before_switch("a version that readers never saw")
        raise KeyboardInterrupt

    monkeypatch.setattr(merge.store, "replace", stopped)
    with pytest.raises(KeyboardInterrupt):
        run("2100-01-01 00:00:00+00:00")
    monkeypatch.setattr(merge.store, "replace", whole)
    run("2100-01-01 00:00:00+00:00")
    run("2100-01-01 00:00:00+00:00")
    got = sorted(rows_of(spark.table(ws.table("lm"))), key=repr)
    assert got == sorted(rows_of(consolidate.units_by_line_month(sales, False)), key=repr)


def test_lifecycle_takes_the_stored_definition(spark, tmp_path):
    spark.range(1).selectExpr("1 AS OTHER", "'x' AS NAME").write.parquet(f"{tmp_path}/vendas.parquet")
    described = tasks.fact_table_lifecycle(spark, str(tmp_path)).where("table_name = 'sales'").collect()
    assert [(r["column_name"], r["data_type"]) for r in described] == [("OTHER", "int"), ("NAME", "string")]


def test_post_merge_keeps_posts_without_times_and_follows_changed_months(spark):
    def posts(*rows):
        when = lambda t: t and dt.datetime.fromisoformat(t)
        made = [(i, when(at), "pt", text, None, None, None, when(fetched)) for i, at, text, fetched in rows]
        return spark.createDataFrame(made, schemas.ARCHIVED_POST)

    table = Workspace(spark, "t_merge_odd").table("posts")
    merge.merge_posts(posts((1, None, "a", "2020-01-01"), (2, "2020-01-05", "b", "2020-01-06"), (3, "2020-01-07", "c", None)), table)
    merge.merge_posts(posts((4, None, "d", "2020-02-01"), (2, "2020-02-05", "moved", "2020-02-06"), (3, "2020-01-07", "again", None)), table)
    merge.merge_posts(posts((3, None, "known", "2020-01-08"), (1, None, "older", None)), table)
    found = {r["id"]: (r["text"], r["lang"]) for r in spark.table(table).collect()}
    assert found == {1: ("a", "pt"), 2: ("moved", "pt"), 3: ("known", "pt"), 4: ("d", "pt")}
    assert spark.table(table).count() == 4
