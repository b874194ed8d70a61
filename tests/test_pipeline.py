"""Snapshot loads: failures keep the old table, restarts resume, merges are idempotent."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import pipeline
from starmart.sources import LoadError, SnapshotStore, read_bronze, read_table
from starmart.sources.snapshots import Written

from .conftest import data_dir

AS_OF = dt.datetime(2025, 1, 1)


def test_failed_write_keeps_previous_snapshot(spark, fresh_warehouse):
    store = SnapshotStore(spark, fresh_warehouse)
    store.write(spark.range(3), "silver", "t", "run1")
    failing = spark.range(5).select(F.assert_true(F.col("id") < 2).alias("id"))
    with pytest.raises(LoadError, match="silver.t"):
        store.write(failing, "silver", "t", "run2")
    assert store.read("silver", "t").count() == 3
    store.write(spark.range(7), "silver", "t", "run3")
    assert store.read("silver", "t").count() == 7


def test_refresh_resumes_after_a_stop(spark, fresh_warehouse):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "extract_lines")
    store = SnapshotStore(spark, fresh_warehouse)
    # Stop after bronze and part of silver.
    paths = pipeline.write_bronze(lines, store, "run")
    bronze = {t: spark.read.parquet(p) for t, p in paths.items() if t != pipeline.REJECTS}
    from starmart.plans import silver
    store.write(silver.silver_customers(bronze["crm_cust_info"], AS_OF), "silver", "crm_cust_info", "run")
    resumed = SnapshotStore(spark, fresh_warehouse)
    result = {(r.layer, r.table_name): r.rows for r in pipeline.warehouse_refresh(lines, resumed, "run", AS_OF).collect()}
    commits = resumed.commits().where(F.col("run_id") == "run").groupBy("layer", "table_name").count()
    assert commits.where(F.col("count") > 1).count() == 0
    uninterrupted = SnapshotStore(spark, fresh_warehouse + "/other")
    fresh = {(r.layer, r.table_name): r.rows for r in pipeline.warehouse_refresh(lines, uninterrupted, "x", AS_OF)
             .collect()}
    assert result == fresh and len(result) == 15


def test_silver_load_keeps_row_counts(spark, fresh_warehouse):
    rows = {r.table_name: (r.rows_read, r.rows_written) for r in jobs.load_silver(spark, data_dir("odd")).collect()}
    assert all(read == written for t, (read, written) in rows.items() if t != "crm_cust_info")
    assert rows["crm_cust_info"][1] < rows["crm_cust_info"][0]


def test_merges_are_idempotent(spark, fresh_warehouse):
    folder = data_dir("sf0.001")
    first = jobs.sales_incremental_append(spark, folder)
    n = first.count()
    again = jobs.sales_incremental_append(spark, folder)
    assert again.count() == n
    bronze = read_bronze(spark, folder)
    assert n > bronze["crm_sales_details"].count()
    a = jobs.customer_upsert(spark, folder).drop("dwh_create_date")
    assert a.count() == a.select("cst_id").distinct().count()


def test_gold_is_published_for_sql(spark, fresh_warehouse):
    rows = {r.table_name: r.rows for r in jobs.build_gold(spark, data_dir("sf0.001")).collect()}
    for table, n in rows.items():
        assert spark.sql(f"SELECT count(*) FROM {table}").first()[0] == n
    keys = spark.sql("SELECT min(customer_key), max(customer_key), count(*) FROM dim_customers").first()
    assert (keys[0], keys[1]) == (1, keys[2])


def test_preview_rows_are_table_rows(spark):
    folder = data_dir("odd")
    preview = jobs.preview_rows(spark, folder)
    table = read_table(spark, folder, "crm_cust_info")
    assert preview.count() == min(100, table.count())
    assert preview.exceptAll(table).count() == 0


def test_load_timings_cover_every_written_table(spark, fresh_warehouse):
    from starmart.sources import load_timings
    store = SnapshotStore(spark, fresh_warehouse)
    pipeline.warehouse_refresh(read_table(spark, data_dir("sf0.001"), "extract_lines"), store, "timed", AS_OF)
    rows = load_timings(store, "timed").collect()
    per_table = [r for r in rows if r.table_name is not None]
    assert {r.layer for r in rows} == {"staging", "bronze", "silver", "gold", "reports"}
    assert len(per_table) == 1 + 7 + 6 + 3 + 1 and all(r.seconds >= 0 for r in per_table)


def test_tables_committed_at_once_all_become_current(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    written = [Written("silver", f"t{n}", f"{tmp_path}/t{n}", 0.0) for n in range(12)]
    with ThreadPoolExecutor(max_workers=12) as pool:
        list(pool.map(lambda w: store.commit("run", w), written))
    assert sorted(r.table_name for r in store.commits().collect()) == sorted(w.table for w in written)
    assert all(SnapshotStore(spark, str(tmp_path)).committed_path("silver", w.table, "run") == w.path for w in written)
    assert len(list((tmp_path / "_commits").glob("*.parquet"))) < 12
