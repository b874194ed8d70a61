"""Streams that stop and restart end with the same rows as one batch over the whole input."""

import tempfile

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart import streaming
from starmart.plans import ingest, silver
from starmart.sources import read_table
from starmart.sources.csv_lines import accepted_rows, parse_lines

from .conftest import data_dir

AS_OF = dt.datetime(2025, 1, 1)


def _split(df, order_col, parts, folder):
    """Writes ``df`` as numbered files in ``order_col`` order; returns their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    dirs = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").write.parquet(path)
        dirs.append(path)
    return dirs


def _run_in_two_deliveries(spark, source, make_query, parts=4):
    """Feeds the first half of the files, stops, then the rest with the same checkpoint."""
    work = tempfile.mkdtemp(prefix="stream-")
    files = _split(source, F.col("_order"), parts, f"{work}/staged")
    inbox = f"{work}/inbox"
    schema = source.drop("_order").schema
    for batch in (files[: parts // 2], files[parts // 2:]):
        for path in batch:
            spark.read.parquet(path).drop("_order").write.mode("append").parquet(inbox)
        stream = streaming.stream_table(spark, inbox, schema, max_files_per_trigger=1)
        make_query(stream, work).awaitTermination()
    return work


def test_silver_sales_stream_survives_restart(spark):
    sales = read_table(spark, data_dir("sf0.001"), "crm_sales_details")
    source = sales.withColumn("_order", F.rand(3))
    work = _run_in_two_deliveries(
        spark, source, lambda s, w: streaming.silver_sales_stream(s, f"{w}/sink", f"{w}/ckpt"))
    got = spark.read.parquet(f"{work}/sink").drop("dwh_create_date")
    want = silver.silver_sales(sales, AS_OF).drop("dwh_create_date")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_daily_sales_counts_late_rows_once(spark):
    sales = read_table(spark, data_dir("sf0.001"), "crm_sales_details")
    # Random arrival order: later files carry many order dates older than ones already seen.
    source = sales.withColumn("_order", F.rand(5))
    work = _run_in_two_deliveries(spark, source, lambda s, w: streaming.daily_sales(s, f"{w}/sink", f"{w}/ckpt"))
    got = streaming.latest_per_key(spark, f"{work}/sink", ["order_date"])
    cleaned = silver.silver_sales(sales, AS_OF).where(F.col("sls_order_dt").isNotNull())
    want = cleaned.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("bigint").alias("total_sales"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_extract_ingest_and_arrival_counts_survive_restart(spark):
    lines = read_table(spark, data_dir("sf0.001"), "extract_lines")
    source = lines.withColumn("_order", F.col("received_at"))
    work = _run_in_two_deliveries(spark, source, lambda s, w: streaming.extract_ingest(
        s, f"{w}/accepted", f"{w}/rejected", f"{w}/ckpt"))
    got = spark.read.parquet(f"{work}/accepted").drop("batch_id")
    bronze, rejects = ingest.bronze_from_lines(lines)
    want = accepted_rows(parse_lines(lines), "crm_sales_details", "file_name", "line_no")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    got_rejects = spark.read.parquet(f"{work}/rejected").drop("batch_id")
    want_rejects = rejects.where(F.col("table_name") == "crm_sales_details")
    assert got_rejects.exceptAll(want_rejects).count() == 0 and want_rejects.exceptAll(got_rejects).count() == 0

    work = _run_in_two_deliveries(spark, source, lambda s, w: streaming.arrival_counts(s, f"{w}/sink", f"{w}/ckpt"))
    counts = streaming.latest_per_key(spark, f"{work}/sink", ["source_file", "window_start"])
    assert counts.agg(F.sum("lines")).first()[0] == parse_lines(lines).count()
    assert counts.agg(F.sum("rejected")).first()[0] == rejects.count()


def test_late_lines_reopen_silent_orders(spark, tmp_path):
    def arrive(*lines):
        rows = [(f"source_{'erp/loc_A101' if order is None else 'crm/sales_details'}/{day}-{n}.csv", 2, dt.datetime(2024, 1, day, hour),
                 "CU1,DE" if order is None else f"{order},A,1,20240101,20240101,20240101,5,1,5") for n, (order, day, hour) in enumerate(lines)]
        frame = spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, line string")
        frame.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = streaming.stream_table(spark, f"{tmp_path}/inbox", frame.schema)
        streaming.order_arrivals(stream, f"{tmp_path}/sink", f"{tmp_path}/ckpt").awaitTermination()
        found = streaming.silent_orders(spark, f"{tmp_path}/sink").collect()
        return sorted((r.sls_ord_num, r.silence, r.lines, r.first_received.day, r.last_received.day) for r in found)

    assert arrive(("SO1", 1, 0), ("SO1", 1, 9), ("SO2", 2, 0), (None, 2, 9)) == []  # exactly a day is not silent yet
    assert arrive((None, 2, 10)) == [("SO1", 1, 2, 1, 1)]
    # SO1 goes on after its silence; a line of SO2 was received long ago but is read only now.
    assert arrive(("SO1", 5, 0), ("SO2", 1, 1)) == [("SO1", 1, 2, 1, 1), ("SO2", 1, 2, 1, 2)]
    assert arrive((None, 9, 0)) == [("SO1", 1, 2, 1, 1), ("SO1", 2, 1, 5, 5), ("SO2", 1, 2, 1, 2)]
