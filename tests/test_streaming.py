"""Streaming jobs across stops and restarts, with late and repeated rows arriving in later files."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from support import data_dir, frame
from leadlake import jobs
from leadlake.plans import funnel, staging
from leadlake.schemas import raw_schema
from leadlake.sources.raw import RawTables
from leadlake.sources.seeds import action_rules
from leadlake.streaming import passages
from leadlake.streaming.common import run_available
from leadlake.streaming.landing import ingest_stream
from leadlake.streaming.log_counts import stream_log_action_counts
from leadlake.streaming.passages import stream_lead_passages
from leadlake.streaming.payments import first_payments_aggregate, stream_first_payments


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def split_in_files(df, folder, parts):
    """Write ``df`` as files arriving one part at a time; yields after each part lands."""
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.mode("append").parquet(folder)
        yield i


def log_parts():
    # Old rows first; rows of later days and then all rows again (a replayed sync) arrive later.
    return [F.col("id") % 3 == 0, F.col("id") % 3 == 1, (F.col("id") % 3 == 2) | (F.col("id") % 7 == 0)]


def test_landing_survives_restarts(spark):
    log = RawTables(spark, data_dir("sf0.001")).tb_crm_log_clientes
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    for _ in split_in_files(log, src, log_parts()):
        landed = ingest_stream(spark, src, raw_schema("tb_crm_log_clientes"), f"{out}/raw", f"{out}/chk",
                               max_files_per_trigger=1)
    expected = log.where(log_parts()[0]).unionByName(log.where(log_parts()[1])).unionByName(log.where(log_parts()[2]))
    assert bag(landed) == bag(expected)
    again = ingest_stream(spark, src, raw_schema("tb_crm_log_clientes"), f"{out}/raw", f"{out}/chk")
    assert again.count() == expected.count()


def test_first_payments_across_restarts(spark):
    tx = RawTables(spark, data_dir("sf0.001")).tb_transacoes
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    parts = [F.col("id") % 2 == 0, F.col("id") % 2 == 1]
    for _ in split_in_files(tx.orderBy(F.col("id").desc()), src, parts):
        got = stream_first_payments(spark, src, raw_schema("tb_transacoes"), f"{out}/res", f"{out}/chk")
    assert bag(got) == bag(first_payments_aggregate(tx))


def test_streams_without_output_rows(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    tx = RawTables(spark, data_dir("sf0.001")).tb_transacoes.where("status = 'Pendente'")
    tx.write.parquet(f"{src}/tx")
    assert stream_first_payments(spark, f"{src}/tx", raw_schema("tb_transacoes"), f"{out}/a", f"{out}/a-chk").count() == 0
    RawTables(spark, data_dir("sf0.001")).tb_crm_log_clientes.where("id < 0").write.parquet(f"{src}/log")
    args = raw_schema("tb_crm_log_clientes"), action_rules(spark)
    assert stream_log_action_counts(spark, f"{src}/log", *args, f"{out}/b", f"{out}/b-chk").count() == 0
    assert stream_lead_passages(spark, f"{src}/log", *args, f"{out}/c", f"{out}/c-chk").count() == 0


def test_action_counts_count_copies_once(spark):
    log = RawTables(spark, data_dir("sf0.001")).tb_crm_log_clientes
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    rules = action_rules(spark)
    for _ in split_in_files(log, src, log_parts()):
        got = stream_log_action_counts(spark, src, raw_schema("tb_crm_log_clientes"), rules, f"{out}/res",
                                       f"{out}/chk", max_files_per_trigger=1)
    classified = staging.stg_lead_log(log, rules, first_match=True)
    expected = classified.groupBy(F.to_date("data").alias("day"), "id_acao").agg(F.count(F.lit(1)).alias("actions"))
    assert bag(got) == bag(expected)


def test_passages_restated_by_late_rows(spark):
    log = RawTables(spark, data_dir("sf0.001")).tb_crm_log_clientes
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    rules = action_rules(spark)
    cutoff = log.agg(F.expr("percentile_approx(data, 0.5)")).collect()[0][0]
    parts = [F.col("data") >= F.lit(cutoff), F.col("data") < F.lit(cutoff), F.col("data").isNull()]
    for _ in split_in_files(log, src, parts):
        got = stream_lead_passages(spark, src, raw_schema("tb_crm_log_clientes"), rules, f"{out}/res", f"{out}/chk")
    assert bag(got) == bag(funnel.lead_passages(staging.stg_lead_log(log, rules)))


def test_passages_touch_the_state_of_a_lead_once(spark, monkeypatch):
    """The passages read their input twice, the state of the stream only once."""
    queries, src, out = [], tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    monkeypatch.setattr(passages, "run_available", lambda query: queries.append(query) or run_available(query))
    rows = [{"id": k, "id_cliente": k % 40, "data": dt.datetime(2025, 1, 1 + k // 40), "acao": "Lead arrematado por A"} for k in range(120)]
    frame(spark, "tb_crm_log_clientes", rows).write.parquet(f"{src}/log")
    got = stream_lead_passages(spark, f"{src}/log", raw_schema("tb_crm_log_clientes"), action_rules(spark), f"{out}/res", f"{out}/chk")
    assert got.count() == 120
    assert sum(op["numRowsUpdated"] for p in queries[0].recentProgress for op in p["stateOperators"]) == 40


def test_registered_jobs_resume(spark):
    """Called again with the same state folder, a job adds the files that arrived in between."""
    raw, state = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="state-")
    tables = RawTables(spark, data_dir("sf0.001"))
    for part in (F.col("id") % 2 == 0, F.col("id") % 2 == 1):
        for name in ("tb_crm_log_clientes", "tb_transacoes"):
            tables[name].where(part).coalesce(1).write.mode("append").parquet(f"{raw}/{name}.parquet")
        got = {n: getattr(jobs, n)(spark, raw, state=f"{state}/{n}") for n in (
            "stream_lead_log", "stream_first_payments", "stream_log_action_counts", "stream_lead_passages")}
    whole = data_dir("sf0.001")
    for name, found in got.items():
        assert bag(found) == bag(getattr(jobs, name)(spark, whole)), name
