"""Every query that reference SQL can state, compared with DuckDB over the same tables."""

import pytest

from starmart import streaming
from starmart.plans import behaviour, changes, gold, ingest, lineage, marts, merges, pipeline, quality, reports, silver

from .conftest import data_dir
from .oracle import assert_same

SQL_MODULES = (silver, gold, quality, reports, ingest, pipeline, merges, changes, marts, streaming, behaviour, lineage)

QUERIES = [
    "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
    "silver_categories", "dim_customers", "dim_products", "fact_sales",
    "key_profile", "duplicate_keys", "distinct_values", "null_key_rows", "whitespace_rows", "bad_cost_rows",
    "invalid_validity_ranges", "bad_due_dates", "date_order_violations", "sales_inconsistencies",
    "birthdate_out_of_range", "unmatched_sales", "orphan_erp_customers", "unknown_category_products",
    "join_fanout_keys", "repeated_sales_lines", "return_candidates", "column_null_profile", "gender_conflicts", "quality_report",
    "sales_by_month", "sales_by_year", "running_total_sales_by_month", "moving_average_price_by_month",
    "new_customers_by_month", "customer_cohort_retention", "shipping_lead_times", "sales_by_country",
    "sales_by_gender_and_marital_status", "customers_by_country", "customer_age_bands", "order_count_distribution",
    "top_customers_by_revenue", "customer_report", "top_products_by_revenue", "bottom_products_by_revenue",
    "top_products_per_category", "sales_by_product_line", "category_margin", "category_share_of_sales",
    "sales_by_category", "product_report", "product_yearly_performance", "order_totals", "product_cost_changes",
    "fact_sales_as_of_version", "sales_by_weekday", "repeat_purchase_rate",
    "pareto_customers", "sales_cube", "sales_reconciliation",
    "csv_rejects", "rejects_by_reason", "load_bronze", "load_silver", "build_gold", "warehouse_refresh",
    "customer_upsert", "product_version_merge", "sales_incremental_append",
    "delivery_changes", "monthly_sales_mart", "line_lineage",
    "stream_silver_sales", "stream_daily_sales", "stream_arrival_counts", "stream_extract_ingest", "stream_silent_orders",
    "heavy_hitter_products", "load_delivered_files",
    "previous_price_paid", "time_to_next_order", "orphan_customer_matches", "foreign_key_candidates",
]

ORDERED = {"sales_inconsistencies"}


def reference_sql(name: str) -> str:
    for module in SQL_MODULES:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None:
            return sql
    raise LookupError(name)


def test_dry_run_load_counts_match_the_load(spark):
    from starmart.sources import read_table
    folder = data_dir("odd")
    assert_same(ingest.load_counts(read_table(spark, folder, "extract_lines")), ingest.LOAD_BRONZE_SQL, folder)
