"""Orders whose lines have stopped arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import BRONZE
from ..sources.csv_lines import reject_reason, split_fields, target_table, typed_columns
from .sales import _batch_folders, _start, latest_per_key

# Hours without another line after which an order counts as silent.
SILENCE_HOURS = 24


def order_arrivals(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the arrival times of every order's lines, and the last arrival of any line.

    No watermark, so a line counts however late it is read. The state holds the
    times of an order's few lines; all other lines share one row that only keeps
    the latest time. Each micro-batch writes the orders it changed, and a repeated
    batch rewrites them."""
    table, fields = "crm_sales_details", split_fields(F.col("line"))
    loads = (target_table(F.col("file_name")) == table) & (F.col("line_no") != 1) & reject_reason(F.col("line"), fields, BRONZE[table]).isNull()
    arrivals = lines.select(F.when(loads, typed_columns(fields, BRONZE[table])[0]).alias("sls_ord_num"), "received_at") \
        .groupBy("sls_ord_num").agg(F.collect_list(F.when(F.col("sls_ord_num").isNotNull(), F.col("received_at"))).alias("arrivals"),
                                    F.max("received_at").alias("last_received"))
    writer = arrivals.writeStream.outputMode("update").foreachBatch(_batch_folders(sink))
    return _start(writer, checkpoint, available_now).start()


def silent_orders(spark: SparkSession, sink: str, hours: int = SILENCE_HOURS) -> DataFrame:
    """One row per silence of an order so far: ``sls_ord_num, silence, lines, first_received, last_received``.

    A silence is over ``hours`` without a line after one of the order's lines, told by
    the arrival of other lines, not by the clock on the wall. Later lines reopen the
    order, and its silences before them stay as they were."""
    orders = latest_per_key(spark, sink, ["sls_ord_num"])
    now = orders.agg(F.max("last_received").alias("now"))
    times, gap = F.col("times"), F.make_dt_interval(hours=F.lit(hours))
    sorted_times = orders.where(F.col("sls_ord_num").isNotNull()).select("sls_ord_num", F.array_sort("arrivals").alias("times")) \
        .join(F.broadcast(now))

    ends = F.filter(F.sequence(F.lit(1), F.size("times")), lambda n: F.coalesce(F.try_element_at(times, n + 1), F.col("now")) > F.element_at(times, n) + gap)
    found = sorted_times.withColumn("ends", ends)

    def silence(end, n):
        before = F.when(n > 0, F.try_element_at(F.col("ends"), n)).otherwise(0)
        return F.struct((n + 1).alias("silence"), (end - before).cast("bigint").alias("lines"), F.element_at(times, before + 1).alias("first_received"),
                        F.element_at(times, end).alias("last_received"))

    return found.select("sls_ord_num", F.inline(F.transform("ends", silence)))


# Reference SQL (DuckDB) over both deliveries, as used by the tests.
def _sql() -> str:
    from ..plans.ingest import accepted_sql, classified_cte
    later = classified_cte().replace("classified AS", "classified_next AS").replace("FROM extract_lines", "FROM next_extract_lines")
    accepted = accepted_sql("crm_sales_details", "received_at")
    return f"""WITH {classified_cte()}, {later}, delivered AS ({accepted} UNION ALL {accepted.replace('FROM classified', 'FROM classified_next')}),
newest AS (SELECT max(received_at) AS now FROM (SELECT received_at FROM extract_lines UNION ALL SELECT received_at FROM next_extract_lines)),
lines AS (SELECT sls_ord_num, received_at, coalesce(lead(received_at) OVER o, now) > received_at + INTERVAL 24 HOURS AS silent
  FROM delivered, newest WHERE sls_ord_num IS NOT NULL WINDOW o AS (PARTITION BY sls_ord_num ORDER BY received_at)),
runs AS (SELECT *, coalesce(sum(CAST(silent AS INTEGER)) OVER (PARTITION BY sls_ord_num ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM lines)
SELECT sls_ord_num, CAST(run + 1 AS INTEGER) AS silence, count(*) AS lines, min(received_at) AS first_received, max(received_at) AS last_received
FROM runs GROUP BY sls_ord_num, run HAVING bool_or(silent)"""


STREAM_SILENT_ORDERS_SQL = _sql()
