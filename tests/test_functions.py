"""Cleaning expressions on small hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from leadlake.functions.dates import clean_iso_date
from leadlake.functions.lists import token_as_id
from leadlake.functions.money import amount_after_marker, amount_pt_br, round_money
from leadlake.functions.text import decode_sex, integer_text_to_long, keep_integer_text


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_keep_integer_text(spark):
    df = one_col(spark, ["01310100", "-5", "01310-100", "", "12\n", "99999999999", None])
    got = [r[0] for r in df.select(keep_integer_text(F.col("v"))).collect()]
    assert got == ["01310100", "-5", None, None, None, "99999999999", None]
    as_long = [r[0] for r in df.select(integer_text_to_long(F.col("v"))).collect()]
    assert as_long == [1310100, -5, None, None, None, 99999999999, None]


def test_clean_iso_date(spark):
    values = ["2024-02-29", "2000-02-29", "1900-02-29", "2023-02-29", "2024-04-31", "2024-13-01", "2024-2-3",
              "0000-00-00", "0000-01-01", "2024", "2024-01-01\n", None]
    got = [r[0] for r in one_col(spark, values).select(clean_iso_date(F.col("v"))).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2000, 2, 29)] + [None] * 10


def test_amount_after_marker(spark):
    values = ["Lead arrematado por unidade 7 no valor de R$ 45,50", "R$45.5", "R$ 50 em 12/03", "R$", "sem valor",
              "R$ 1.234,56", "r$ 10,00", None]
    got = [r[0] for r in one_col(spark, values).select(amount_after_marker(F.col("v"))).collect()]
    assert got == [Decimal("45.50"), Decimal("45.50"), Decimal("501203.00"), None, None, None, None, None]


def test_amount_pt_br(spark):
    values = ["R$ 1.234,56", "R$45.5", "R$ 50 em 12/03", "R$ 45,50.", "R$", "nada", "R$ 12.345.678,90"]
    got = [r[0] for r in one_col(spark, values).select(amount_pt_br(F.col("v"))).collect()]
    assert got == [Decimal("1234.56"), Decimal("45.50"), Decimal("50.00"), Decimal("45.50"), None, None,
                   Decimal("12345678.90")]


def test_round_money_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.675"),), (Decimal("-2.665"),), (None,)], "v decimal(28,8)")
    got = [r[0] for r in df.select(round_money(F.col("v"))).collect()]
    assert got == [Decimal("2.68"), Decimal("-2.67"), None]


def test_decode_sex(spark):
    df = spark.createDataFrame([(0,), (1,), (-2,), (-1,), (2,), (None,)], "v int")
    assert [r[0] for r in df.select(decode_sex(F.col("v"))).collect()] == ["M", "F", None, None, None, None]


def test_token_as_id(spark):
    values = [" 7", "8 ", "", "x1", "-3", "99999999999999999999", "+5", "1 2"]
    got = [r[0] for r in one_col(spark, values).select(token_as_id(F.col("v"))).collect()]
    assert got == [7, 8, None, None, -3, None, None, None]


def test_strict_modes_fail_on_bad_values(spark):
    import pytest

    from leadlake.functions.json import extract_paths
    from leadlake.functions.text import text_to_boolean

    good = one_col(spark, ["R$ 10,00", "sem valor"])
    assert [r[0] for r in good.select(amount_after_marker(F.col("v"), strict=True)).collect()] == [Decimal("10.00"), None]
    with pytest.raises(Exception):
        one_col(spark, ["R$ 1.234,56"]).select(amount_after_marker(F.col("v"), strict=True)).collect()
    with pytest.raises(Exception):
        one_col(spark, ["x1"]).select(token_as_id(F.col("v"), strict=True)).collect()
    with pytest.raises(Exception):
        one_col(spark, ["0000-01-01"]).select(clean_iso_date(F.col("v"), strict=True)).collect()
    assert one_col(spark, ["2024-02-30"]).select(clean_iso_date(F.col("v"), strict=True)).collect()[0][0] is None
    with pytest.raises(Exception):
        # Made-up truncated payload.
        one_col(spark, ['{"placa": ']).select(extract_paths(F.col("v"), {"p": ["placa"]}, strict=True)["p"]).collect()
    flags = [r[0] for r in one_col(spark, ["on", " OFF", "true", "0", "talvez", None]).select(text_to_boolean(F.col("v"))).collect()]
    assert flags == [True, False, True, False, None, None]


def test_elapsed_hours_ignore_clock_changes(spark):
    """The night of 2018-11-04 had 23 hours in Sao Paulo; timestamps without zone still lie 24 hours apart."""
    from leadlake.functions.dates import hours_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2018-11-03 12:00:00' AS a, TIMESTAMP_NTZ'2018-11-04 12:00:00.5' AS b")
        assert row.select(hours_between(row.b, row.a)).first()[0] == 24 + 0.5 / 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
