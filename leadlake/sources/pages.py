"""Landing the saved response pages of a connector, in order and resumable."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from leadlake.streaming.common import run_available

# Times keep their microseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
READ_TASKS = 256


@dataclass
class Pages(InputPartition):
    first: int
    last: int
    files: list[str]


class SavedPages(DataSource):
    """A stream of saved response pages: one row with ``page`` and ``body`` for each.

    Page n is a text file in the folder ``page=<n>`` of ``path``, numbered from 1. The stream's position is a page
    number: pages come in order, one that is saved again later is not read again, and if one is missing the stream
    waits for it rather than passing over it. ``until`` stops at a page. The driver lists the folders and the tasks
    open the files with pyarrow, so they have to lie in a shared folder, on HDFS or in an object store.
    """

    @classmethod
    def name(cls) -> str:
        return "saved_pages"

    def schema(self) -> str:
        return "page bigint, body string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return SavedPagesReader(self.options["path"], int(self.options.get("until", "0")))


class SavedPagesReader(DataSourceStreamReader):
    def __init__(self, path: str, until: int):
        self._path, self._until = path, until

    def _store(self) -> tuple[fs.FileSystem, str]:
        if re.match(r"[a-z][a-z0-9]+:", self._path):
            return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", self._path))
        return fs.LocalFileSystem(), self._path

    def _folders(self) -> dict[int, str]:
        store, root = self._store()
        found = ((re.fullmatch(r"page=(\d+)", f.base_name), f) for f in store.get_file_info(fs.FileSelector(root, allow_not_found=True)))
        return {int(m[1]): f.path for m, f in found if m and f.type == fs.FileType.Directory}

    def initialOffset(self) -> dict:
        return {"page": 0}

    def latestOffset(self) -> dict:
        have, last = self._folders(), 0
        while last + 1 in have and (not self._until or last < self._until):
            last += 1
        return {"page": last}

    def partitions(self, start: dict, end: dict) -> list[Pages]:
        have = self._folders()
        size = max(1, -(-(end["page"] - start["page"]) // READ_TASKS))
        return [Pages(a, b, [have[n] for n in range(a, b + 1)])
                for a in range(start["page"] + 1, end["page"] + 1, size) for b in [min(a + size - 1, end["page"])]]

    def read(self, partition: Pages) -> Iterator[tuple[int, str]]:
        store, _ = self._store()
        for page, folder in enumerate(partition.files, partition.first):
            # Copies of a page in its folder are deliveries of the same page.
            file = min(f.path for f in store.get_file_info(fs.FileSelector(folder)) if f.is_file and f.base_name[0] not in "._")
            with store.open_input_stream(file) as f:
                yield page, f.read().decode()


def land_saved_pages(spark: SparkSession, path: str, schema: StructType, target: str, checkpoint: str, overlap: int = 1,
                     until: int | None = None, page_col: str = "pagina") -> DataFrame:
    """Append the records of the saved pages at ``path`` to the Parquet table at ``target`` and return it.

    A page is a JSON list of records with the columns of ``schema``; ``page_col`` has its number. Every page after the
    first begins with the last ``overlap`` records of the page before it, as connectors do that start at the last seen
    record; these land once. The landed files and the position are committed together, so a landing that stopped
    anywhere goes on with the first page that hasn't landed, and landed pages are never read again. ``until`` lands
    the pages up to that number only. A page that can't be read stops the landing, and nothing of its batch lands.
    """
    spark.dataSource.register(SavedPages)
    reader = spark.readStream.format("saved_pages").option("path", path)
    pages = (reader.option("until", until) if until else reader).load()
    record = F.from_json("body", f"array<{schema.simpleString()}>", {**JSON_OPTIONS, "mode": "FAILFAST"})
    records = pages.select(F.col("page").alias(page_col), F.posexplode(record).alias("_place", "_record"))
    landed = records.where((F.col(page_col) == 1) | (F.col("_place") >= overlap)).select("_record.*", page_col)
    run_available(landed.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    return spark.read.schema(StructType([*schema.fields]).add(page_col, "long")).parquet(target)
