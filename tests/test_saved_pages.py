"""Saved connector pages land once each, wherever the landing stops."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, LongType, StringType, StructType, TimestampNTZType

from leadlake.sources.pages import land_saved_pages

SCHEMA = StructType().add("id", LongType()).add("nome", StringType()).add("valor", DecimalType(28, 8)).add("em", TimestampNTZType())


def row(i):
    """A made-up record, with missing, empty and awkward texts."""
    return {"id": i, "nome": [None, "", 'é "x"\n', "a"][i % 4], "valor": f"{i}.12345678", "em": f"2024-01-02T03:04:05.{i:06d}"}


def save(folder, page, body, name="part-0.txt"):
    (folder / f"page={page}").mkdir(exist_ok=True, parents=True)
    (folder / f"page={page}" / name).write_text(body, encoding="utf-8")


def body(page, size=5):
    first = (page - 1) * size - (page > 1)
    return json.dumps([{k: v for k, v in row(i).items() if v is not None} for i in range(first, page * size)]).replace('"valor": "', '"valor": ').replace(
        '12345678"', "12345678")


def want(pages, size=5):
    return [(i, row(i)["nome"], Decimal(row(i)["valor"]), dt.datetime.fromisoformat(row(i)["em"]), i // size + 1) for i in range(pages * size)]


def test_landing_goes_on_where_it_stopped(spark, tmp_path):
    pages, target, state = tmp_path / "pages", f"{tmp_path}/raw", f"{tmp_path}/state"

    def land(**more):
        return sorted(map(tuple, land_saved_pages(spark, str(pages), SCHEMA, target, state, **more).collect()))
    for k in range(1, 8):
        save(pages, k, body(k))
    assert land(until=3) == want(3)
    save(pages, 3, body(3), "part-1.txt")  # delivered once more
    save(pages, 9, body(9))                # before page 8
    assert land() == want(7)
    save(pages, 7, body(7), "part-1.txt")
    assert land() == want(7)
    save(pages, 8, body(8)[:-9])           # cut off
    with pytest.raises(Exception, match="(?i)malformed"):
        land()
    save(pages, 8, body(8))
    assert land() == want(9)
    before = {f.name for f in (tmp_path / "raw").glob("*.parquet")}
    assert land() == want(9) and {f.name for f in (tmp_path / "raw").glob("*.parquet")} == before


def test_no_pages(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    assert land_saved_pages(spark, f"{tmp_path}/pages", SCHEMA, f"{tmp_path}/raw", f"{tmp_path}/state").count() == 0
