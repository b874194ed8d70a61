"""Streaming loads of order lines and delivered CSV lines.

Every query checkpoints its progress and writes with exactly-once effect: the
file sink's own log for appended rows, or, where a micro-batch writes through
``foreachBatch``, one output folder per batch id that a replayed batch simply
rewrites. Stateful aggregations keep their totals in the checkpoint, so a
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import silver
from ..sources.csv_lines import accepted_rows, parse_lines, rejected_lines, source_folder

BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, in file arrival order.

    The path is read as a glob matching exactly itself, so a table stored as a
    single file streams like one stored as a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trimmed = path.rstrip("/")
    return reader.parquet(f"{trimmed[:-1]}[{trimmed[-1]}]")


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def silver_sales_stream(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Cleans streamed order lines and appends them to the silver sales table at ``sink``.

    Each row is cleaned on its own, so the query needs no state; the file sink's
    log makes the append exactly-once across restarts."""
    cleaned = lines.select(*silver.clean_sales_columns(), F.current_timestamp().cast("timestamp_ntz")
                           .alias("dwh_create_date"))
    return _start(cleaned.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(sink)


def _batch_folders(sink: str):
    """foreachBatch writer putting each micro-batch in its own folder; a replayed batch overwrites it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")
    return write


def latest_per_key(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over the batch folders of an updating aggregate."""
    rows = spark.read.parquet(sink)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", BATCH_COLUMN)


def daily_sales(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Daily line count, revenue and quantity by order date, late rows included.

    No watermark: a line for any past day updates that day whenever it arrives.
    The state holds one row per calendar day, which the calendar bounds. Each
    micro-batch writes the days it changed; :func:`latest_per_key` reads the
    current totals."""
    cleaned = lines.select(*silver.clean_sales_columns()).where(F.col("sls_order_dt").isNotNull())
    totals = cleaned.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").cast("bigint").alias("total_sales"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"))
    writer = totals.writeStream.outputMode("update").foreachBatch(_batch_folders(sink))
    return _start(writer, checkpoint, available_now).start()


def arrival_counts(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Data lines received and rejected per source file type and UTC hour of arrival.

    No watermark: a line counts in its own hour however late its file is read.
    The state holds one row per file type and hour, which the calendar bounds."""
    parsed = parse_lines(lines)
    counts = parsed.groupBy(source_folder(F.col("file_name")).alias("source_file"),
                            F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    out = counts.select("source_file", F.col("w.start").alias("window_start"), "lines", "rejected")
    writer = out.writeStream.outputMode("update").foreachBatch(_batch_folders(sink))
    return _start(writer, checkpoint, available_now).start()


def extract_ingest(lines: DataFrame, accepted_sink: str, rejected_sink: str, checkpoint: str,
                   folder: str = "sales_details", table: str = "crm_sales_details",
                   available_now: bool = True) -> StreamingQuery:
    """Loads streamed CSV lines of one source file type into its bronze table,
    quarantining rejects. Lines are tagged with their file and line number, and
    late lines load whenever they arrive."""
    mine = lines.where(source_folder(F.col("file_name")) == folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            accepted_rows(parsed, table, "file_name", "line_no").write.mode("overwrite") \
                .parquet(f"{accepted_sink}/{BATCH_COLUMN}={batch_id}")
            rejected_lines(parsed).write.mode("overwrite").parquet(f"{rejected_sink}/{BATCH_COLUMN}={batch_id}")
        finally:
            parsed.unpersist()

    return _start(mine.writeStream.foreachBatch(write), checkpoint, available_now).start()


# Reference SQL (DuckDB) for the final state of each stream, as used by the tests.
def _sql():
    from ..plans.ingest import accepted_sql, classified_cte
    from ..plans.silver import SILVER_SALES_SQL, silver_sql
    stream_silver = (f"SELECT * EXCLUDE (dwh_create_date) FROM ({SILVER_SALES_SQL}) s")
    daily = silver_sql("""
SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity FROM ss WHERE sls_order_dt IS NOT NULL GROUP BY 1""")
    arrivals = f"""WITH {classified_cte()}
SELECT split_part(file_name, '/', 2) AS source_file,
  to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
  count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM classified GROUP BY 1, 2"""
    ingest = (f"WITH {classified_cte()} {accepted_sql('crm_sales_details', 'file_name', 'line_no')}")
    return stream_silver, daily, arrivals, ingest


STREAM_SILVER_SALES_SQL, STREAM_DAILY_SALES_SQL, STREAM_ARRIVAL_COUNTS_SQL, STREAM_EXTRACT_INGEST_SQL = _sql()
