"""Identity clusters against a brute-force union-find; sketches against exact answers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from support import data_dir, frame
from leadlake.operators.graph import connected_components
from leadlake.plans import identity, reports
from leadlake.sources.raw import RawTables


def brute_clusters(rows):
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def keys(r):
        out = []
        p = r.get("telefone1")
        if p is not None and p != "" and set(p) != {"0"}:
            out.append(("p", p))
        c = "".join(ch for ch in (r.get("cpf") or "") if ch.isdigit())
        if len(c) == 11:
            out.append(("c", c))
        e = (r.get("email") or "").lower().strip(" ")
        if e:
            out.append(("e", e))
        return out

    seen = {}
    for r in rows:
        for k in keys(r):
            if k in seen:
                a, b = find(seen[k]), find(r["id"])
                parent[max(a, b)] = min(a, b)
            else:
                seen[k] = r["id"]
    comp = {i: find(i) for i in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {i: (c, size[c]) for i, c in comp.items()}


def test_clusters_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1, 120):
        rows.append({"id": i,
                     "telefone1": rnd.choice([None, "", "00000000000", f"119{rnd.randint(0, 40):08d}", " 1190"]),
                     "cpf": rnd.choice([None, f"{rnd.randint(0, 30):03d}.456.789-01", "123", f"{rnd.randint(0, 60):011d}"]),
                     "email": rnd.choice([None, "", " ", f" User{rnd.randint(0, 50)}@Mail.com ", "x@y"])})
    got = {r.id: (r.cluster_id, r.cluster_size)
           for r in identity.lead_identity_clusters(frame(spark, "tb_crm_clientes", rows)).collect()}
    assert got == brute_clusters(rows)


def test_long_chain_converges(spark):
    # Each lead shares a phone with the next one: one component of 60 leads.
    rows = [{"id": i, "telefone1": f"phone{i // 2}" if i % 2 else f"phone{(i - 1) // 2}"} for i in range(1, 61)]
    rows += [{"id": i + 100, "cpf": f"{i // 2:011d}"} for i in range(0, 60)]
    got = identity.lead_identity_clusters(frame(spark, "tb_crm_clientes", rows)).collect()
    assert {(r.id, r.cluster_id, r.cluster_size) for r in got} == brute_clusters_set(rows)


def brute_clusters_set(rows):
    return {(i, c, s) for i, (c, s) in brute_clusters(rows).items()}


def test_top_log_authors_thresholds(spark):
    raw = RawTables(spark, data_dir("sf0.01"))
    log = raw.tb_crm_log_clientes
    exact = log.dropDuplicates().groupBy("id_usuario").count()
    total = exact.agg(F.sum("count")).collect()[0][0]
    shares = {r.id_usuario: r["count"] / total for r in exact.collect()}
    got = {r.id_usuario: r.rows_approx for r in reports.top_log_authors(log).collect()}
    assert all(shares[u] >= 0.005 for u in got)
    assert all(u in got for u, s in shares.items() if s >= 0.01)
    counts = {r.id_usuario: r["count"] for r in exact.collect()}
    assert all(abs(got[u] - counts[u]) <= 0.001 * total for u in got)


def test_approx_distinct_leads(spark):
    log = RawTables(spark, data_dir("sf0.01")).tb_crm_log_clientes
    got = {(r.id_usuario, r.month): (r.rows_exact, r.leads_approx) for r in reports.approx_leads_per_author_month(log).collect()}
    month = F.trunc(F.to_date("data"), "month")
    exact = log.dropDuplicates().groupBy("id_usuario", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id_cliente").alias("d")).collect()
    assert len(exact) == len(got)
    within = 0
    for r in exact:
        n, approx = got[(r.id_usuario, r.month)]
        assert n == r.n
        if r.d < 100:
            assert approx == r.d
        within += abs(approx - r.d) <= 0.05 * r.d
    assert within >= 0.95 * len(exact)


def test_offer_quantiles_rank_error(spark):
    # Made-up offers: 1..1000 in one month and a handful in another.
    rows = [{"id": i, "valor_oferta": Decimal(i), "data_oferta": dt.datetime(2024, 1, 1 + i % 28)} for i in range(1, 1001)]
    rows += [{"id": 5000 + i, "valor_oferta": Decimal(i), "data_oferta": dt.datetime(2024, 2, 1)} for i in range(5)]
    rows += [{"id": 9000, "valor_oferta": None, "data_oferta": dt.datetime(2024, 1, 1)}]
    got = {r.month: r for r in reports.approx_offer_quantiles(frame(spark, "tb_bol_lances_cli", rows)).collect()}
    jan = got[dt.date(2024, 1, 1)]
    assert jan.n == 1000
    for q, v in [(0.5, jan.p50), (0.9, jan.p90), (0.99, jan.p99)]:
        assert abs(v - q * 1000) <= 10
    assert got[dt.date(2024, 2, 1)].n == 5


def test_long_chains_and_isolated_nodes(spark):
    """Descending and shuffled chains are the slowest shapes for label propagation."""
    n = 1000
    chain = [(i + 1, i) for i in range(1, n)]
    other = list(range(5001, 5301))
    random.Random(3).shuffle(other)
    edges = spark.createDataFrame(chain + list(zip(other, other[1:])) + [(7, 7)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*range(1, n + 1), *other, 9999]], "id long")
    got = {r.id: r.label for r in connected_components(nodes, edges).collect()}
    assert got == {**{i: 1 for i in range(1, n + 1)}, **{i: 5001 for i in other}, 9999: 9999}
    empty = connected_components(nodes, edges.limit(0))
    assert empty.where("id = label").count() == n + 301
