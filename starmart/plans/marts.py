"""Stored summaries that follow the deliveries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import SnapshotStore
from ..sources.csv_lines import accepted_rows, parse_lines
from ..sources.snapshots import PATH_SEPARATOR
from . import silver
from .pipeline import run_id_for

LAYER, MONTHLY_SALES = "marts", "monthly_sales"


def monthly_totals(sales: DataFrame) -> DataFrame:
    """``order_month, lines, total_sales, total_quantity`` of cleaned order lines; those without a date form a NULL month."""
    return sales.groupBy(F.trunc("sls_order_dt", "month").cast("date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("total_sales"), F.sum("sls_quantity").alias("total_quantity"))


def current_months(stored: DataFrame) -> DataFrame:
    """Each month as the last delivery that touched it left it."""
    values = F.struct("lines", "total_sales", "total_quantity", "previous_sales", "restated")
    return stored.groupBy("order_month").agg(F.max_by(values, "delivery").alias("m")).select("order_month", "m.*")


def restated_months(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """The months of ``arrived`` (monthly totals of a delivery) with its totals added."""
    touched = arrived.select(F.col("order_month").alias("_month"))
    before = current.join(F.broadcast(touched), F.col("order_month").eqNullSafe(F.col("_month")), "left_semi").drop("restated")
    added = arrived.withColumn("previous_sales", F.lit(None).cast("bigint"))
    totals = ("lines", "total_sales", "total_quantity", "previous_sales")
    return before.unionByName(added).groupBy("order_month").agg(*[F.sum(c).alias(c) for c in totals]).withColumn("restated", F.lit(True))


def monthly_sales_mart(existing: DataFrame, existing_id: str, deliveries: Mapping[str, DataFrame], store: SnapshotStore,
                       as_of: dt.datetime) -> DataFrame:
    """Brings the stored monthly sales up to date with the deliveries so far, and returns them.

    The table starts with the totals of ``existing``, which ``existing_id``
    names. Each delivery, by its own name, then adds files with the months it
    touches; all other months stay as they are stored, and a delivery that was
    applied before isn't read again. ``previous_sales`` is a month's total before
    all deliveries."""
    run_id = existing_id
    path = store.committed_path(LAYER, MONTHLY_SALES, run_id)
    if path is None:
        first = monthly_totals(silver.silver_sales(existing, as_of)) \
            .select("*", F.col("total_sales").alias("previous_sales"), F.lit(False).alias("restated"), F.lit(0).alias("delivery"))
        path = store.write(first, LAYER, MONTHLY_SALES, run_id)
    for n, (name, lines) in enumerate(deliveries.items(), start=1):
        run_id = run_id_for(run_id, name)
        applied = store.committed_path(LAYER, MONTHLY_SALES, run_id)
        if applied is None:
            arrived = monthly_totals(silver.silver_sales(accepted_rows(parse_lines(lines), "crm_sales_details"), as_of))
            months = restated_months(current_months(store.open(LAYER, MONTHLY_SALES, path)), arrived)
            part = store.write_files(months.withColumn("delivery", F.lit(n)), LAYER, MONTHLY_SALES, run_id)
            applied = PATH_SEPARATOR.join([path, part.path])
            store.commit(run_id, part._replace(path=applied))
        path = applied
    return current_months(store.open(LAYER, MONTHLY_SALES, path))


# Reference SQL (DuckDB) over the order lines and both deliveries, as used by the tests.
def _monthly_sql() -> str:
    from .ingest import accepted_sql, classified_cte
    table = "crm_sales_details"
    later = classified_cte().replace("classified AS", "classified_next AS").replace("FROM extract_lines", "FROM next_extract_lines")
    delivered = f"{accepted_sql(table)} UNION ALL {accepted_sql(table).replace('FROM classified', 'FROM classified_next')}"
    return f"""WITH {classified_cte()}, {later}, delivered AS ({delivered}),
sales AS (SELECT *, false AS fresh FROM ({silver.SILVER_SALES_SQL})
  UNION ALL SELECT *, true FROM ({silver.SILVER_SALES_SQL.replace(f'FROM {table}', 'FROM delivered')}))
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(sum(sls_sales) FILTER (WHERE NOT fresh) AS BIGINT) AS previous_sales,
  bool_or(fresh) AS restated
FROM sales GROUP BY 1
"""


MONTHLY_SALES_MART_SQL = _monthly_sql()
