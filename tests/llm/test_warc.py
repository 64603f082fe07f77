"""Pages written as archives and read back through the index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

from leadlake.llm import warc
from leadlake.llm.queries import web_archive
from leadlake.session import work_dir


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 20)
    rnd = random.Random(2)
    htmls = [None, "", "<p>é 🙂</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "x" * 300_000, *[f"<p>{rnd.random()}</p>" for _ in range(60)]]
    htmls += [htmls[5]] * 30 + ["", htmls[3]]
    urls = [None, "", "http://A.example.com/x y%20?q=é\n", *[f"https://h{i % 5}.example.org/{i % 11}" for i in range(len(htmls) - 3)]]
    pages = spark.createDataFrame([(i, u, h, "d") for i, (u, h) in enumerate(zip(urls, htmls))],
                                  "page_id long, url string, html string, digest string").repartition(3)
    root = work_dir(spark, "archive-test")
    warc.write_archives(pages, f"{root}/archives")
    warc.write_index(spark, f"{root}/archives", f"{root}/index", block_captures=4)
    rows = warc.find_captures(spark, f"{root}/index", pages.repartition(2)).collect()
    got = {int(r.record): r for r in rows}
    assert len(got) == len(htmls) == len(rows)
    first = {}
    for i, html in enumerate(htmls):
        data, r = (html or "").encode(), got[i]
        home = first.setdefault(data, i)
        assert (r.kind, r.refers_to) == (("response", None) if home == i else ("revisit", str(home)))
        assert r.payload_bytes == len(data) and r.digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.url == (urls[i] or "") and r.payload == ((html or "") if home == i else None)
    for some in (["https://h3.example.org/3", "http://a.example.com/x y%20?q=é\n"], ["http://nowhere.example/"], [None], []):
        want = sorted(i for i, u in enumerate(urls) if warc.url_key(u or "") in [warc.url_key(s or "") for s in some])
        found = warc.find_captures(spark, f"{root}/index", spark.createDataFrame([(u,) for u in some], "url string"))
        assert sorted(int(r.record) for r in found.collect()) == want and bool(want) == (some not in (["http://nowhere.example/"], []))
    assert gzip.decompress(warc.SEPARATOR) == b""
    assert warc.url_key("HTTP://www.Example.com/A?b") == "com,example,www)/A?b"


def test_archives_are_read_in_pieces(tmp_path):
    records = [b"a" * n + b"z" for n in (1, 30, 2, 17, 300)]
    (tmp_path / "part-0").write_bytes(b"".join(r + warc.SEPARATOR for r in records))
    for piece in (1, 5, 19, 21, 64, 10_000):
        found = list(warc._records(f"{tmp_path}/part-0", piece))
        assert [data for _, data in found] == records
        assert [at for at, _ in found] == [sum(len(r) + len(warc.SEPARATOR) for r in records[:k]) for k in range(5)]


def test_odd_ids_and_empty_table(spark):
    pages = spark.createDataFrame([(None, "u", "a"), (1, "u", "a"), (1, "u", "a"), (2, "v", "a"), (None, "w", "b")],
                                  "page_id long, url string, html string")
    for k, table in enumerate((pages, pages.limit(0))):
        root = work_dir(spark, f"archive-odd-{k}")
        warc.write_archives(table, f"{root}/archives")
        warc.write_index(spark, f"{root}/archives", f"{root}/index")
        rows = warc.find_captures(spark, f"{root}/index", table).collect()
        assert sorted((r.record or "", r.kind, r.refers_to or "") for r in rows) == ([
            ("", "response", ""), ("", "revisit", "1"), ("1", "response", ""), ("1", "response", ""), ("2", "revisit", "1")] if k == 0 else [])


def test_report(spark, tmp_path):
    pages = [(3, "http://a.example/", "x"), (1, "http://b.example/", "x"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    digest = lambda text: base64.b32encode(hashlib.sha1(text).digest()).decode()
    assert sorted(map(tuple, web_archive(spark, str(tmp_path)).collect())) == [
        (1, 1, digest(b"x"), "response", None), (2, 0, digest(b""), "response", None), (3, 1, digest(b"x"), "revisit", 1)]
