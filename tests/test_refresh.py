"""The full refresh builds everything whose raw tables are there, and says what it did."""

from __future__ import annotations

import os
import uuid

from support import data_dir
from leadlake import jobs
from leadlake.session import setting
from leadlake.sources.raw import RawTables


def test_refresh_reports_every_step(spark):
    report = {(r.step, r.name): (r.state, r.rows) for r in jobs.refresh_warehouse(spark, data_dir("sf0.001")).collect()}
    marts = {name: state for (step, name), state in report.items() if step == "mart"}
    assert len(marts) == 8 and all(state == "published" and rows > 0 for state, rows in marts.values())
    for job, mart in [("recognized_sales", "fact_vendas"), ("attributed_sales", "fact_vendas_bolsa"), ("lead_passages", "fact_crm_leads")]:
        assert getattr(jobs, job)(spark, data_dir("sf0.001")).exceptAll(spark.table(f"mart.{mart}")).count() == 0
    views = {name: state for (step, name), (state, _) in report.items() if step == "view"}
    assert len(views) == 20
    # These tables are not in the test set.
    assert {v for v, state in views.items() if state == "skipped"} == {
        "stg_services", "stg_vehicles", "stg_receipts", "stg_authorities", "stg_origins", "stg_lead_services"}
    assert all(spark.table(v).columns for v, state in views.items() if state == "registered")
    assert report["source", "nibo.niboreceipts"] == ("missing", None)
    assert report["test", "not_null tb_sedes.id"] == ("passed", 0) and report["test", "unique tb_orgaos.id"] == ("not run", None)


def test_refresh_with_a_missing_table(spark, tmp_path):
    for file in os.listdir(data_dir("sf0.001")):
        if file.startswith("tb_") and file != "tb_transacoes.parquet":
            os.symlink(os.path.join(data_dir("sf0.001"), file), tmp_path / file)
    marts = {r.name: r.state for r in jobs.refresh_warehouse(spark, str(tmp_path)).collect() if r.step == "mart"}
    assert {name for name, state in marts.items() if state == "skipped"} == {"fact_vendas", "fact_vendas_bolsa", "agg_consultas_atrasadas"}


def test_refresh_lands_its_sources(spark):
    """The lead exchange comes from a database, and rows that change there arrive with the next refresh."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    raw = RawTables(spark, data_dir("sf0.001"))
    for table in ("tb_bol_lances_grupo", "tb_bol_lances"):
        raw[table].write.jdbc(url, table)
    with setting(spark, "spark.leadlake.source.bolsa.url", url):
        for _ in range(2):
            report = {r.name: r.state for r in jobs.refresh_warehouse(spark, data_dir("sf0.001")).collect()}
            assert report["bolsa.tb_bol_lances"] == "landed" and report["bolsa.tb_bol_lances_cli"] == "missing"
            assert report["fact_leads_leiloados"] == "skipped" and report["fact_vendas"] == "published"
            landed = spark.table("raw.tb_bol_lances")
            assert landed.exceptAll(raw.tb_bol_lances).count() == raw.tb_bol_lances.exceptAll(landed).count() == 0
            raw.tb_bol_lances_grupo.limit(5).write.jdbc(url, "tb_bol_lances_grupo", mode="overwrite")
        assert spark.table("raw.tb_bol_lances_grupo").count() == 5
