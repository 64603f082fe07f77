"""Scans of the raw layer: one Parquet table per raw source table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leadlake.schemas import RAW_DDL


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Scan a named raw table under its declared schema (no footer reads to infer one).

    Column pruning and filters reach the Parquet reader. Tables without a declared schema are inferred.
    """
    path = raw_path(raw_dir, table)
    if table in RAW_DDL:
        return spark.read.schema(RAW_DDL[table]).parquet(path)
    return spark.read.parquet(path)


class RawTables:
    """Lazy access to the raw tables under one folder, each scanned once per job."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self._cache: dict[str, DataFrame] = {}

    def has(self, table: str) -> bool:
        """Whether the table has been landed."""
        try:
            self.spark.read.parquet(raw_path(self.raw_dir, table))
            return True
        except AnalysisException:
            return False

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self[table]

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_source(self.spark, self.raw_dir, table)
        return self._cache[table]


class LandedTables(RawTables):
    """Raw tables that a run has landed, by name."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._cache = tables

    def has(self, table: str) -> bool:
        return table in self._cache
