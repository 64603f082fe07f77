"""Sources and sinks: versioned publishing, JDBC round trips and syncs, connector files, change batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import data_dir
from leadlake import jobs
from leadlake.session import setting, work_dir
from leadlake.sources.changes import apply_changes, upsert_by_key
from leadlake.sources.publish import in_written_order, publish_file_view, publish_jdbc, publish_table, publish_view
from leadlake.sources.seeds import action_rules, load_action_rules


def test_action_rules_seed(spark):
    rules = action_rules(spark)
    assert [r[0] for r in rules] == sorted(r[0] for r in rules)
    assert {3, 4, 8, 9, 15, 22} <= {r[0] for r in rules}
    assert load_action_rules(spark).count() == len(rules)


def test_publish_table_replaces_and_keeps_old_version_on_failure(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    name = f"t_{uuid.uuid4().hex[:6]}"
    first = spark.createDataFrame([(1, "a")], "id bigint, v string")
    got = publish_table(first, name, layer="Mart", root=root)
    assert [tuple(r) for r in got.collect()] == [(1, "a")]
    second = spark.createDataFrame([(2, "b"), (3, "c")], "id bigint, v string")
    assert sorted(tuple(r) for r in publish_table(second, name, layer="MART", root=root).collect()) == [(2, "b"), (3, "c")]
    failing = spark.range(3).select(F.col("id"), F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        publish_table(failing, name, layer="mart", root=root)
    assert sorted(tuple(r) for r in spark.table(f"mart.{name}").collect()) == [(2, "b"), (3, "c")]


def test_publish_table_with_other_columns(spark):
    root, name = tempfile.mkdtemp(prefix="publish-"), f"t_{uuid.uuid4().hex[:6]}"
    publish_table(spark.range(3), name, layer="mart", root=root)
    got = publish_table(spark.range(2).selectExpr("id", "'x' AS v"), name, layer="mart", root=root)
    assert sorted(tuple(r) for r in got.collect()) == [(0, "x"), (1, "x")] == sorted(tuple(r) for r in spark.table(f"mart.{name}").collect())


def test_tables_in_equal_buckets_join_without_moving_rows(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    names = [f"b_{uuid.uuid4().hex[:6]}" for _ in range(2)]
    rows = spark.range(5000).select((F.col("id") % 700).alias("k"), "id").unionByName(spark.range(3000).select(F.lit(None).cast("long").alias("k"), "id"))
    for _ in range(2):  # the second time replaces the first
        a, b = (publish_table(rows, n, layer="mart", root=root, buckets=("k", 4)) for n in names)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = a.join(b.groupBy("k").count(), "k")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 5000
    assert a.exceptAll(rows).count() == rows.exceptAll(spark.table(f"mart.{names[0]}")).count() == 0
    plain = publish_table(rows.limit(7), names[0], layer="mart", root=root)
    assert plain.count() == spark.table(f"mart.{names[0]}").count() == 7


def test_marts_join_on_leads_without_moving_rows(spark):
    leads, passages = jobs.lead_dimension(spark, data_dir("sf0.001")), jobs.lead_passages_first_exit(spark, data_dir("sf0.001"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Exchange" not in leads.join(passages, "id_crm_cliente")._jdf.queryExecution().executedPlan().toString()


def test_sorted_tables_are_read_in_order(spark):
    """Several files, of which the last is the largest and would be read first."""
    name = f"o_{uuid.uuid4().hex[:6]}"
    sizes = F.repeat(F.lit("x"), F.when(F.col("id") > 900, 2000).otherwise(1))
    rows = spark.range(1000).repartition(5).select("id", F.concat(sizes, F.rand(1).cast("string")).alias("text")).orderBy("id")
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "90"):
        table = publish_table(rows, name, layer="mart", root=tempfile.mkdtemp(prefix="publish-"))
    assert len(table.inputFiles()) > 1
    assert [r.id for r in in_written_order(table).collect()] == list(range(1000))


def test_disputes_come_newest_first(spark):
    newest = {r.id_crm_cliente: r.id for r in jobs.latest_dispute_per_lead(spark, data_dir("sf0.01")).collect()}
    ids = [newest[r.id_lead] for r in jobs.disputed_leads(spark, data_dir("sf0.01")).collect()]
    assert ids == sorted(ids, reverse=True) and len(set(ids)) > 10


def test_mart_jobs_replace_their_tables(spark):
    for job, table in [("lead_dimension", "dim_crm_leads"), ("recognized_sales", "fact_vendas"), ("auction_outcomes", "fact_leads_leiloados"),
                       ("disputed_leads", "fact_leads_contestados"), ("lead_passages", "fact_crm_leads")]:
        getattr(jobs, job)(spark, data_dir("odd"))
        again = getattr(jobs, job)(spark, data_dir("sf0.001"))
        assert again.count() == spark.table(f"mart.{table}").count() > 0
        assert again.exceptAll(spark.table(f"mart.{table}")).count() == 0


def test_view_sees_later_files(spark):
    path = f"{work_dir(spark, 'view-test')}/t.parquet"
    spark.range(3).write.parquet(path)
    publish_file_view(spark, "some_rows", path, ["id + 1 AS id"])
    assert spark.table("some_rows").count() == 3
    spark.range(10, 15).write.mode("append").parquet(path)
    assert sorted(r.id for r in spark.sql("SELECT * FROM some_rows").collect()) == [1, 2, 3, 11, 12, 13, 14, 15]
    spark.range(2).write.mode("overwrite").parquet(path)
    assert spark.table("some_rows").count() == 2


def test_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([(None, 1, "old"), (1, 1, "old"), (2, 1, "kept")], "k long, n int, v string")
    batch = spark.createDataFrame([(None, 1, "new"), (1, 1, "new"), (None, 2, "new")], "k long, n int, v string")
    got = {(r.k, r.n): r.v for r in upsert_by_key(target, batch, ["k", "n"]).collect()}
    assert got == {(None, 1): "new", (1, 1): "new", (None, 2): "new", (2, 1): "kept"}


def test_publish_view_recomputes(spark):
    publish_view(spark.range(3), "three_rows")
    assert spark.sql("SELECT count(*) FROM three_rows").collect()[0][0] == 3


def test_jdbc_round_trip_keeps_scale_and_microseconds(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame(
        [(1, Decimal("123.45678912"), dt.datetime(2024, 1, 2, 3, 4, 5, 678901), "ação  "), (2, None, None, None)],
        "id bigint, valor decimal(38,8), t timestamp_ntz, s string")
    back = publish_jdbc(df, url, "T1", column_types={"valor": "DECIMAL(31,8)"})
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.schema == df.schema
    again = publish_jdbc(df.limit(1), url, "T1", column_types={"valor": "DECIMAL(31,8)"})
    assert again.count() == 1


def test_apply_changes_newest_wins_and_is_idempotent(spark):
    schema = "id bigint, v string, cur timestamp_ntz, st int"
    t = dt.datetime
    current = spark.createDataFrame([(1, "old", t(2024, 1, 1), 1), (2, "keep", t(2024, 1, 1), 1),
                                     (3, "gone", t(2024, 1, 1), 1), (4, "nullcur", None, 1)], schema)
    batch = spark.createDataFrame([(1, "new", t(2024, 2, 1), 1), (2, "older", t(2023, 1, 1), 1),
                                   (3, "del", t(2024, 2, 1), 5), (4, "batch", None, 1), (5, "added", None, 1)], schema)
    deleted = F.col("st") == 5
    snap = apply_changes(current, batch, ["id"], "cur", deleted)
    got = sorted((r.id, r.v) for r in snap.collect())
    assert got == [(1, "new"), (2, "keep"), (4, "batch"), (5, "added")]
    again = apply_changes(snap, batch, ["id"], "cur", deleted)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in snap.collect())


def test_upsert_by_key(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k bigint, o int, v string")
    batch = spark.createDataFrame([(1, 2, "B"), (1, 3, "C")], "k bigint, o int, v string")
    once = upsert_by_key(target, batch, ["k", "o"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, 1, "a"), (1, 2, "B"), (1, 3, "C"), (2, 1, "c")]
    twice = upsert_by_key(once, batch, ["k", "o"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
