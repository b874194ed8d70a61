"""Applying deliveries to the stored tables: upsert, version merge and append.

Accepted lines go to a log per table that remembers each line's file, number and
content, so a line that comes again is not applied again, and one that comes again
with other content replaces the one before. The merged
tables follow from the source table and the log, and each is committed together
with the log, so an interrupted merge changes neither.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import first_per_key
from ..schemas import BRONZE
from ..sources import SnapshotStore
from ..sources.csv_lines import accepted_rows, parse_lines
from ..sources.snapshots import PATH_SEPARATOR, Written
from . import silver

LOG = "delivered_lines"
PLACE = ["file_name", "line_no"]
LINE = [*PLACE, "content"]


def merged_customer_records(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """The winning raw record per customer id among the stored and delivered records.

    The warehouse keeps the earliest record per id, so merging is taking the
    first record per id of the union."""
    candidates = existing.unionByName(delivered).where(F.col("cst_id").isNotNull())
    return first_per_key(candidates, "cst_id", silver.CUSTOMER_KEEP_ORDER)


def latest_versions(log: DataFrame) -> DataFrame:
    """Of each version id, the rows of the last delivery that had it; rows without an id all stay."""
    last = log.groupBy("prd_id").agg(F.max("delivery").alias("_last"))
    known = log.join(last, "prd_id").where(F.col("delivery") == F.col("_last")).drop("_last")
    return known.unionByName(log.where(F.col("prd_id").isNull()))


def merged_product_versions(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored versions whose id was delivered are replaced by all delivered rows with
    that id; other stored rows and new delivered rows are kept, NULL ids from both sides."""
    delivered_ids = delivered.where(F.col("prd_id").isNotNull()).select("prd_id").distinct()
    kept = existing.join(delivered_ids, "prd_id", "left_anti")
    return kept.unionByName(delivered)


def customer_history(existing: DataFrame, deliveries: Sequence[DataFrame], as_of: dt.datetime) -> DataFrame:
    """One row per version of a customer's cleaned record, in the order of the deliveries.

    A delivered record that equals the customer's previous one makes no version.
    ``valid_from`` is the UTC date on which the delivery's first line arrived,
    NULL for the source table."""
    def records(rows: DataFrame, source: int) -> DataFrame:
        return silver.silver_customers(rows, as_of).drop("dwh_create_date").withColumn("_source", F.lit(source))

    found = records(existing, 0).withColumn("valid_from", F.lit(None).cast("date"))
    for n, lines in enumerate(deliveries, start=1):
        day = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("received_at")) / 86_400).cast("int"))
        arrived = F.broadcast(lines.agg(day.alias("valid_from")))
        found = found.unionByName(records(accepted_rows(parse_lines(lines), "crm_cust_info"), n).crossJoin(arrived))
    values = [c for c in found.columns if c not in ("cst_id", "_source", "valid_from")]
    order = Window.partitionBy("cst_id").orderBy("_source")
    same = F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(order))
    versions = found.withColumn("_same", same).where(~F.col("_same"))
    return versions.select("cst_id", F.row_number().over(order).alias("version"), *values, "valid_from",
                           F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"))


def log_delivery(lines: DataFrame, table: str, store: SnapshotStore, run_id: str,
                 clean: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Written:
    """Adds the accepted lines of ``table`` that are new to its log, as files of their own.

    Logged lines whose place now holds other content, as in a corrected file, are
    taken out, for which the log is written anew. Returns all of the log's files, not
    committed yet. ``clean`` turns bronze rows into the rows to keep and leaves the
    line's place and content."""
    path = store.current_path(LOG, table)
    parts, last = path.split(PATH_SEPARATOR) if path else [], 0
    mine = parse_lines(lines).where(F.col("table_name") == table).withColumn("content", F.xxhash64("fields"))
    fresh = accepted_rows(mine, table, *LINE)
    if parts:
        log = store.spark.read.parquet(*parts)
        fresh = fresh.join(log.select(*LINE), LINE, "left_anti")
        last = log.agg(F.max("delivery")).first()[0] or 0
        changed = log.select(*LINE).join(mine.select(*PLACE, F.col("content").alias("_now")), PLACE).where("content <> _now").select(*PLACE)
        if not changed.isEmpty():
            parts = [store.write_files(log.join(changed, PLACE, "left_anti").select(log.columns), LOG, table, run_id).path]
        elif fresh.isEmpty():
            return Written(LOG, table, path, 0.0)
    part = store.write_files(clean(fresh).withColumn("delivery", F.lit(last + 1)), LOG, table, run_id)
    return part._replace(path=PATH_SEPARATOR.join([*parts, part.path]))


def upsert_customers(existing: DataFrame, lines: DataFrame, store: SnapshotStore, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Writes and returns the cleaned customers of the table and all deliveries so far."""
    table = "crm_cust_info"
    log = log_delivery(lines, table, store, run_id)
    delivered = store.open(LOG, table, log.path).select(BRONZE[table].fieldNames())
    merged = silver.clean_customers(merged_customer_records(existing, delivered), as_of)
    store.commit(run_id, log, store.write_files(merged, "silver", table, run_id))
    return store.read("silver", table)


def merge_products(existing: DataFrame, lines: DataFrame, store: SnapshotStore, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Writes and returns the cleaned product versions, validity ranges recomputed across old and new versions."""
    table = "crm_prd_info"
    log = log_delivery(lines, table, store, run_id)
    delivered = latest_versions(store.open(LOG, table, log.path)).select(BRONZE[table].fieldNames())
    merged = silver.silver_products(merged_product_versions(existing, delivered), as_of)
    store.commit(run_id, log, store.write_files(merged, "silver", table, run_id))
    return store.read("silver", table)


def append_sales(existing: DataFrame, existing_id: str, lines: DataFrame, store: SnapshotStore, run_id: str,
                 as_of: dt.datetime) -> DataFrame:
    """Appends the delivered lines, cleaned, to the silver sales table and returns it.

    The table consists of the cleaned source table and the log's files. Earlier
    lines are cleaned again only when the source table, which ``existing_id``
    names, has changed."""
    table = "crm_sales_details"
    bulk = store.committed_path("source", table, existing_id) or \
        store.write(silver.silver_sales(existing, as_of), "source", table, existing_id)
    log = log_delivery(lines, table, store, run_id, lambda rows: rows.select(
        *silver.clean_sales_columns(), silver.as_of_literal(as_of).alias("dwh_create_date"), *LINE))
    whole = log._replace(layer="silver", path=PATH_SEPARATOR.join([bulk, log.path]))
    store.commit(run_id, log, whole)
    return store.read("silver", table)


# Reference SQL (DuckDB) over the tables and ``extract_lines``, as used by the tests.
def _merge_sql():
    from .ingest import accepted_sql, classified_cte
    cust = (f"WITH {classified_cte()}, candidates AS (SELECT * FROM crm_cust_info UNION ALL "
            f"{accepted_sql('crm_cust_info')}), "
            + silver.SILVER_CUSTOMERS_SQL.strip().removeprefix("WITH ").replace("FROM crm_cust_info", "FROM candidates"))
    prod = (f"WITH {classified_cte()}, delivered AS ({accepted_sql('crm_prd_info')}), merged AS ("
            "SELECT * FROM crm_prd_info p WHERE p.prd_id IS NULL OR p.prd_id NOT IN "
            "(SELECT prd_id FROM delivered WHERE prd_id IS NOT NULL) UNION ALL SELECT * FROM delivered) "
            + silver.SILVER_PRODUCTS_SQL.replace("FROM crm_prd_info", "FROM merged"))
    sales = (f"WITH {classified_cte()}, merged AS (SELECT * FROM crm_sales_details UNION ALL "
             f"{accepted_sql('crm_sales_details')}) "
             + silver.SILVER_SALES_SQL.replace("FROM crm_sales_details", "FROM merged"))
    return cust, prod, sales


CUSTOMER_UPSERT_SQL, PRODUCT_VERSION_MERGE_SQL, SALES_INCREMENTAL_APPEND_SQL = _merge_sql()
