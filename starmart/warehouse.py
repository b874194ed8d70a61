"""The warehouse over one folder of source tables.

:class:`Warehouse` reads the six bronze tables of a folder and derives the
silver and gold layers from them on demand. Silver tables are lazy DataFrames;
the star is written when first used, and every report reads that copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from . import __version__
from .plans import gold, pipeline, silver
from .schemas import BRONZE_TABLES
from .sources import SnapshotStore, ensure_checkpoint_dir, files_fingerprint, read_bronze, warehouse_dir

# Reporting date of a run unless the session sets ``starmart.as_of``
# (``yyyy-MM-dd HH:mm:ss``): it stamps silver rows and bounds birth dates.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def run_as_of(spark: SparkSession) -> dt.datetime:
    value = spark.conf.get("starmart.as_of", None)
    return dt.datetime.fromisoformat(value) if value else DEFAULT_AS_OF


class Warehouse:
    """Bronze, silver and gold views of the source tables stored under ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
                 bronze: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = run_as_of(spark) if as_of is None else as_of
        self._bronze = bronze

    @cached_property
    def bronze(self) -> Mapping[str, DataFrame]:
        return self._bronze if self._bronze is not None else read_bronze(self.spark, self.source_dir)

    @cached_property
    def silver(self) -> Mapping[str, DataFrame]:
        return silver.build_silver(self.bronze, self.as_of)

    @cached_property
    def star(self) -> Mapping[str, DataFrame]:
        """The gold tables. Those of a source folder are written once and read
        from there until a source table, the run date or the library changes."""
        if self._bronze is not None:
            ensure_checkpoint_dir(self.spark)
            return gold.build_gold(self.silver)
        store = SnapshotStore(self.spark, warehouse_dir(self.spark, self.source_dir))
        paths = pipeline.write_gold(self.silver, store, self.run_id("star", BRONZE_TABLES))
        return {t: store.open("gold", t, p) for t, p in paths.items()}

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension alone, for what needs no sales: the order lines are not read."""
        ensure_checkpoint_dir(self.spark)
        return gold.dim_customers(*[self.silver[t] for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")])

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension alone, like :attr:`customers`."""
        ensure_checkpoint_dir(self.spark)
        return gold.dim_products(*[self.silver[t] for t in ("crm_prd_info", "erp_px_cat_g1v2")])

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact without storing the star, for a report that reads few of its columns: only those are moved."""
        return gold.fact_sales(self.silver["crm_sales_details"], self.products, self.customers)

    def run_id(self, purpose: str, tables: Iterable[str]) -> str:
        """The id of a run over the source tables as they are now."""
        return pipeline.run_id_for(purpose, files_fingerprint(self.spark, self.source_dir, tables), self.as_of, __version__)

    @property
    def dim_customers(self) -> DataFrame:
        return self.star["dim_customers"]

    @property
    def dim_products(self) -> DataFrame:
        return self.star["dim_products"]

    @property
    def fact(self) -> DataFrame:
        return self.star["fact_sales"]

    @property
    def gold(self) -> Mapping[str, DataFrame]:
        return self.star
