"""Data-quality checks find injected faults and pass on clean rows."""

from __future__ import annotations

from support import frame
from leadlake.operators import quality


def test_checks_find_faults(spark):
    parent = frame(spark, "tb_bol_lances_grupo", [{"id": 1}, {"id": 2}])
    child = frame(spark, "tb_bol_lances_cli", [{"id": 1, "id_lance": 1}, {"id": 2, "id_lance": 9},
                                               {"id": 2, "id_lance": 9}, {"id": 3, "id_lance": None},
                                               {"id": None, "id_lance": 2}])
    assert sorted(tuple(r) for r in quality.check_unique(child, "id").collect()) == [(2, 2)]
    assert quality.check_not_null(child, "id").count() == 1
    bad = quality.check_relationship(child, "id_lance", parent, "id").select("id", "id_lance").collect()
    assert sorted(tuple(r) for r in bad) == [(2, 9), (2, 9)]


def test_report_counts_every_check(spark):
    branches = frame(spark, "tb_sedes", [{"id": 1, "sede": None, "operador": 7}, {"id": 1, "sede": "x", "operador": 8}])
    users = frame(spark, "tb_usuarios", [{"id": 7}])
    report = quality.quality_report(spark, {"tb_sedes": branches, "tb_usuarios": users},
                                    unique=[("tb_sedes", "id")], not_null=[("tb_sedes", "sede"), ("tb_sedes", "id")],
                                    relationships=[("tb_sedes", "operador", "tb_usuarios", "id")])
    got = {(r.check_name, r.column_name): r.failures for r in report.collect()}
    assert got == {("unique", "id"): 1, ("not_null", "sede"): 1, ("not_null", "id"): 0,
                   ("relationships", "operador"): 1}


def test_top_one_per_key_null_order(spark):
    from leadlake.operators.topk import earliest_per_key, latest_per_key

    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d")], "k int, o int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["v"], ["o"]).collect()}
    earliest = {r.k: r.v for r in earliest_per_key(df, ["k"], ["v"], ["o"]).collect()}
    assert latest == {1: "b", 2: "d"}      # NULL order values count lowest
    assert earliest == {1: "c", 2: "d"}    # and are taken last when looking for the least


def test_checks_of_absent_tables_and_columns_keep_their_rows(spark):
    report = quality.quality_report(spark, {"here": spark.range(3)}, unique=[("here", "id"), ("gone", "id")],
                                    not_null=[("here", "id"), ("here", "other")], relationships=[("here", "id", "gone", "id")])
    assert {(r.check_name, r.table_name, r.column_name): r.failures for r in report.collect()} == {
        ("unique", "here", "id"): 0, ("unique", "gone", "id"): None, ("not_null", "here", "id"): 0,
        ("not_null", "here", "other"): None, ("relationships", "here", "id"): None}
