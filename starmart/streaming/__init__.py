"""Structured Streaming versions of the sales loads and the delivery monitor."""

from .orders import STREAM_SILENT_ORDERS_SQL, order_arrivals, silent_orders
from .sales import (
    STREAM_ARRIVAL_COUNTS_SQL, STREAM_DAILY_SALES_SQL, STREAM_EXTRACT_INGEST_SQL, STREAM_SILVER_SALES_SQL, arrival_counts, daily_sales, extract_ingest, latest_per_key, silver_sales_stream, stream_table,
)

__all__ = ["STREAM_ARRIVAL_COUNTS_SQL", "STREAM_DAILY_SALES_SQL", "STREAM_EXTRACT_INGEST_SQL",
           "STREAM_SILENT_ORDERS_SQL", "STREAM_SILVER_SALES_SQL", "arrival_counts", "daily_sales", "extract_ingest", "latest_per_key", "order_arrivals",
           "silent_orders", "silver_sales_stream",
           "stream_table"]
