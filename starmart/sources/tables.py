"""Reading stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from ..schemas import BRONZE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scans a whole table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class LazyTables(Mapping):
    """Tables under a folder, each read on first access."""

    def __init__(self, spark: SparkSession, root: str, names: tuple[str, ...]):
        self._spark, self._root, self._names = spark, root, names
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._read:
            self._read[name] = read_table(self._spark, self._root, name)
        return self._read[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_bronze(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """The six bronze tables stored under ``root``, each read when first used."""
    return LazyTables(spark, root, BRONZE_TABLES)


def publish_views(tables: Mapping[str, DataFrame]) -> None:
    """Publishes each DataFrame under its name for SQL in the same session
    (``SELECT ... FROM dim_customers``), replacing any earlier view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def files_fingerprint(spark: SparkSession, root: str, names: Iterable[str]) -> str:
    """A digest of the tables' file names, sizes and modification times, which changes whenever a table does.

    Only the folders are listed; no file is opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(root, n) for n in names])
    files = sorted(tuple(map(str, r)) for r in listed.select("path", "length", "modificationTime").collect())
    return hashlib.sha1(repr(files).encode()).hexdigest()
