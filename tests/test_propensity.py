"""The win-propensity model learns a signal that is present and ranks held-out passages by it."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from leadlake.plans.propensity import CATEGORICAL, NUMERIC, fit_propensity, passage_features, score, training_rows


def test_held_out_ranking(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1200):
        auctioned = rnd.random() < 0.5
        won = rnd.random() < (0.85 if auctioned else 0.15)
        # Made-up passages: auctioned leads usually end won, the others usually lost.
        rows.append((i, "Conquistado" if won else "Perdido", "Lead arrematado" if auctioned else "Cadastro manual",
                     "SP", "?", float(rnd.randint(0, 20)), float(rnd.randint(0, 5)), float(rnd.randint(0, 500)),
                     1.0 if auctioned else 0.0, float(rnd.randint(0, 90)) if auctioned else 0.0, 1.0, 1.0,
                     float(rnd.randint(0, 23))))
    cols = ["id", "status"] + CATEGORICAL + NUMERIC
    df = spark.createDataFrame(rows, cols)
    labelled = training_rows(df)
    train, test = labelled.where(F.col("id") % 4 != 0), labelled.where(F.col("id") % 4 == 0)
    scored = score(fit_propensity(train), test).select("label", "p_won").collect()
    pos = [r.p_won for r in scored if r.label == 1.0]
    neg = [r.p_won for r in scored if r.label == 0.0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    accuracy = sum((r.p_won >= 0.5) == (r.label == 1.0) for r in scored) / len(scored)
    assert auc > 0.75 and accuracy > 0.75


def test_features_hold_only_what_was_known(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    passages = spark.createDataFrame(
        [(1, 1, "Lead arrematado", day(5), "Aberto"), (1, 2, "Cadastro manual", day(9), "Perdido"), (2, 1, "Cadastro manual", day(1), "Aberto"),
         (None, 1, "Cadastro manual", day(3), "Aberto")],
        "id_crm_cliente long, ordem_passagem int, acao_entrada string, data_entrada timestamp_ntz, status string")
    actions = [(1, day(2), 1), (1, day(4), 3), (1, day(5), 1), (1, day(7), 1), (1, None, 1), (None, day(1), 1)]
    auctions = [(1, day(5), 10.0, " A "), (1, day(8), 99.0, "b"), (1, day(20), 500.0, "z"), (None, day(1), 7.0, "c")]
    leads = spark.createDataFrame([(1, " sp ", day(4), "a@b", None)], "id long, uf string, creatAt timestamp_ntz, email string, telefone1 string")
    rows = passage_features(
        passages, spark.createDataFrame(actions, "id_crm_cliente long, data timestamp_ntz, id_acao int"), leads,
        spark.createDataFrame(auctions, "id_crm_cliente long, timeout timestamp_ntz, valor double, score string")).collect()
    got = {(r.id_crm_cliente, r.ordem_passagem): (r.actions_before, r.activities_before, r.auctions, r.max_auction_value, r.score, r.uf,
                                                  r.hours_since_created) for r in rows}
    nothing = (0, 0, 0, 0, "?", "?", 0)
    assert got == {(1, 1): (2, 1, 1, 10, "a", "SP", 24), (1, 2): (4, 3, 2, 99, "b", "SP", 120), (2, 1): nothing, (None, 1): nothing}
