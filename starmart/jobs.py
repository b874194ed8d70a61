"""Named jobs over a folder of source tables.

Each job takes a Spark session and the folder holding the source tables and
returns a DataFrame; jobs that write tables write them under the session's
warehouse folder (see :mod:`starmart.sources.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import uuid

from . import streaming
from .plans import analytics, behaviour, changes, discovery, ingest, lineage, marts, merges, pipeline, quality, reports, stable_keys
from .schemas import BRONZE_TABLES
from .sources import SnapshotStore, publish_views, read_table, warehouse_dir
from .sources.csv_files import write_csv_files
from .warehouse import Warehouse


# -- silver -----------------------------------------------------------------

def _written(spark: SparkSession, source_dir: str, df: DataFrame, layer: str, table: str) -> DataFrame:
    """Writes a table to the warehouse, in place of the one before, and returns it."""
    store = _store(spark, source_dir)
    return store.open(layer, table, store.write(df, layer, table, uuid.uuid4().hex[:16]))


def _written_silver(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return _written(spark, source_dir, Warehouse(spark, source_dir).silver[table], "silver", table)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written_silver(spark, source_dir, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written_silver(spark, source_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written_silver(spark, source_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written_silver(spark, source_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written_silver(spark, source_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written_silver(spark, source_dir, "erp_px_cat_g1v2")


# -- gold -------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, also published as the view ``dim_customers``."""
    df = Warehouse(spark, source_dir).dim_customers
    publish_views({"dim_customers": df})
    return df


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension, also published as the view ``dim_products``."""
    df = Warehouse(spark, source_dir).dim_products
    publish_views({"dim_products": df})
    return df


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, published as ``fact_sales`` together with both dimensions it was keyed from."""
    wh = Warehouse(spark, source_dir)
    publish_views({"dim_customers": wh.dim_customers, "dim_products": wh.dim_products, "fact_sales": wh.fact})
    return wh.fact


# -- data quality ----------------------------------------------------------

def key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.key_profile(wh.bronze, wh.silver)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.duplicate_key_groups(wh.bronze, wh.silver)


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.coded_domains(wh.bronze, wh.silver)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_rows(Warehouse(spark, source_dir).bronze["crm_cust_info"])


def null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_key_rows(Warehouse(spark, source_dir).bronze["crm_cust_info"])


def whitespace_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.whitespace_rows(wh.bronze, wh.silver)


def bad_cost_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.bad_cost_rows(wh.bronze, wh.silver)


def invalid_validity_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_validity_ranges(Warehouse(spark, source_dir).silver)


def bad_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.bad_due_dates(Warehouse(spark, source_dir).bronze)


def date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.date_order_violations(wh.bronze, wh.silver)


def sales_inconsistencies(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.sales_inconsistencies(wh.bronze, wh.silver)


def birthdate_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.birthdate_out_of_range_rows(wh.bronze, wh.as_of)


def unmatched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.unmatched_sales(wh.silver, {"dim_products": wh.products, "dim_customers": wh.customers})


def orphan_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_erp_customers(Warehouse(spark, source_dir).silver)


def unknown_category_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.unknown_category_products(wh.silver, wh.bronze)


def join_fanout_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.join_fanout_keys(wh.silver, wh.bronze)


def repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_sales_lines(Warehouse(spark, source_dir).bronze)


def return_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.return_candidates(Warehouse(spark, source_dir).bronze)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_null_profile(Warehouse(spark, source_dir).bronze)


def gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.gender_conflicts(Warehouse(spark, source_dir).silver)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return _written(spark, source_dir, quality.quality_report(wh.bronze, wh.silver, wh.as_of), "reports", "quality_report")


# -- reports over the star --------------------------------------------------

def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_month(Warehouse(spark, source_dir).fact)


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_year(Warehouse(spark, source_dir).fact)


def running_total_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.running_total_sales_by_month(Warehouse(spark, source_dir).fact)


def moving_average_price_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.moving_average_price_by_month(Warehouse(spark, source_dir).fact)


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_customers_by_month(Warehouse(spark, source_dir).fact)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(Warehouse(spark, source_dir).fact)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipping_lead_times(Warehouse(spark, source_dir).silver["crm_sales_details"])


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.sales_by_country(wh.fact, wh.dim_customers)


def sales_by_gender_and_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.sales_by_gender_and_marital_status(wh.fact, wh.dim_customers)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customers_by_country(Warehouse(spark, source_dir).customers)


def customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.customer_age_bands(wh.sales, wh.customers, wh.as_of)


def order_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_count_distribution(Warehouse(spark, source_dir).fact)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.top_customers_by_revenue(wh.fact, wh.dim_customers)


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.customer_report(wh.fact, wh.dim_customers)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.top_products_by_revenue(wh.fact, wh.dim_products)


def bottom_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.bottom_products_by_revenue(wh.fact, wh.dim_products)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.top_products_per_category(wh.fact, wh.dim_products)


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.sales_by_product_line(wh.fact, wh.dim_products)


def category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.category_margin(wh.fact, wh.dim_products)


def category_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.category_share_of_sales(wh.fact, wh.dim_products)


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.sales_by_category(wh.fact, wh.dim_products)


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.product_report(wh.fact, wh.dim_products)


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.product_yearly_performance(wh.fact, wh.dim_products)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_totals(Warehouse(spark, source_dir).silver["crm_sales_details"])


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_cost_changes(Warehouse(spark, source_dir).bronze["crm_prd_info"])


def fact_sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.fact_sales_as_of_version(wh.silver["crm_sales_details"], wh.silver["crm_prd_info"])


# -- ingestion and loads ----------------------------------------------------

def _store(spark: SparkSession, source_dir: str) -> SnapshotStore:
    return SnapshotStore(spark, warehouse_dir(spark, source_dir))


def csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.csv_rejects(read_table(spark, source_dir, "extract_lines"))


def rejects_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.rejects_by_reason(read_table(spark, source_dir, "extract_lines"))


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the delivery into a fresh set of bronze snapshots and reports the counts."""
    lines = read_table(spark, source_dir, "extract_lines")
    return pipeline.load_bronze(lines, _store(spark, source_dir), uuid.uuid4().hex[:16])


def load_csv_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads a folder of CSV files into the bronze tables of its warehouse, refusing tables with too many malformed lines.

    ``warehouse`` is the source folder whose warehouse to load, by default ``root`` itself."""
    return pipeline.load_csv_files(spark, root, _store(spark, warehouse or root), uuid.uuid4().hex[:16])


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes silver from the source tables taken as the bronze layer."""
    wh = Warehouse(spark, source_dir)
    return pipeline.load_silver(wh.bronze, _store(spark, source_dir), uuid.uuid4().hex[:16], wh.as_of)


def load_delivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the delivered lines out as CSV files and loads these into bronze."""
    root = f"{warehouse_dir(spark, source_dir)}/incoming/{uuid.uuid4().hex}"
    write_csv_files(read_table(spark, source_dir, "extract_lines"), root)
    return load_csv_files(spark, root, source_dir)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the star that the reports read, unless it is built from the source tables as they are, and publishes it."""
    wh = Warehouse(spark, source_dir)
    return pipeline.build_gold(wh.silver, _store(spark, source_dir), wh.run_id("star", BRONZE_TABLES))


def layout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compares every written silver and gold table with its declared layout."""
    wh = Warehouse(spark, source_dir)
    store = _store(spark, source_dir)
    silver = pipeline.write_silver(wh.bronze, store, wh.run_id("silver", BRONZE_TABLES), wh.as_of)
    return pipeline.layout_check(store, {"silver": silver, "gold": pipeline.write_gold(wh.silver, store, wh.run_id("star", BRONZE_TABLES))})


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery to bronze, silver, gold and quality report; a rerun over the same
    delivery and date resumes the same run, and a changed delivery starts anew."""
    wh = Warehouse(spark, source_dir)
    lines = read_table(spark, source_dir, "extract_lines")
    return pipeline.warehouse_refresh(lines, _store(spark, source_dir), wh.run_id("refresh", ["extract_lines"]), wh.as_of)


DELIVERIES = ("extract_lines", "next_extract_lines")


def apply_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings the whole warehouse up to date with two deliveries in turn; reports every table's rows after each."""
    wh = Warehouse(spark, source_dir)
    lines = [read_table(spark, source_dir, t) for t in DELIVERIES]
    run_id = wh.run_id("deliveries", [*BRONZE_TABLES, *DELIVERIES])
    return pipeline.apply_deliveries(wh.bronze, lines, _store(spark, source_dir), run_id, wh.as_of)


def withdraw_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes the first delivery back out of the warehouse and keeps the one after it; reports what changed per table."""
    wh = Warehouse(spark, source_dir)
    apply_deliveries(spark, source_dir)
    first, *later = DELIVERIES
    applied, run_id = wh.run_id("deliveries", [*BRONZE_TABLES, *DELIVERIES]), wh.run_id(f"without {first}", [*BRONZE_TABLES, *later])
    return pipeline.withdraw_delivery(wh.bronze, [read_table(spark, source_dir, t) for t in later], _store(spark, source_dir),
                                      f"{applied}-{len(DELIVERIES)}", run_id, wh.as_of)


def stable_star_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the star before and after each delivery with surrogate keys that don't change."""
    wh = Warehouse(spark, source_dir)
    apply_deliveries(spark, source_dir)
    store, run_id = _store(spark, source_dir), wh.run_id("deliveries", [*BRONZE_TABLES, *DELIVERIES])
    delivered = [{t: store.open("gold", t, store.committed_path("gold", t, f"{run_id}-{n}")) for t in wh.star} for n in range(1, len(DELIVERIES) + 1)]
    return stable_keys.keep_keys([wh.star, *delivered], store, f"{run_id}-keys")


def line_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns what became of every delivered line once both deliveries are applied."""
    wh, store = Warehouse(spark, source_dir), _store(spark, source_dir)
    run_id = wh.run_id("deliveries", [*BRONZE_TABLES, *DELIVERIES])
    parsed = [pipeline.staged_lines(read_table(spark, source_dir, t), store, f"{run_id}-{n}") for n, t in enumerate(DELIVERIES, start=1)]
    return _written(spark, source_dir, lineage.line_lineage(wh.bronze, parsed), "history", "line_lineage")


# -- applying a delivery to stored tables -----------------------------------

def customer_upsert(spark: SparkSession, source_dir: str, delivery: str = "extract_lines") -> DataFrame:
    """Merges the delivered customer records into the silver customer table."""
    wh = Warehouse(spark, source_dir)
    return merges.upsert_customers(wh.bronze["crm_cust_info"], read_table(spark, source_dir, delivery),
                                   _store(spark, source_dir), uuid.uuid4().hex[:16], wh.as_of)


def product_version_merge(spark: SparkSession, source_dir: str, delivery: str = "extract_lines") -> DataFrame:
    """Applies the delivered product versions by version id to the silver product table."""
    wh = Warehouse(spark, source_dir)
    return merges.merge_products(wh.bronze["crm_prd_info"], read_table(spark, source_dir, delivery),
                                 _store(spark, source_dir), uuid.uuid4().hex[:16], wh.as_of)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns how each customer's cleaned attributes changed between deliveries."""
    wh = Warehouse(spark, source_dir)
    history = merges.customer_history(wh.bronze["crm_cust_info"], [read_table(spark, source_dir, t) for t in DELIVERIES], wh.as_of)
    return _written(spark, source_dir, history, "history", "customers")


def delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the feed of records that each delivery adds or changes."""
    wh, store = Warehouse(spark, source_dir), _store(spark, source_dir)
    run_id = wh.run_id("deliveries", [*BRONZE_TABLES, *DELIVERIES])
    parsed = [pipeline.staged_lines(read_table(spark, source_dir, t), store, f"{run_id}-{n}") for n, t in enumerate(DELIVERIES, start=1)]
    return _written(spark, source_dir, changes.delivery_changes(wh.bronze, parsed, wh.as_of), "history", "delivery_changes")


def monthly_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps the stored monthly sales current, recomputing only the months that a delivery touches."""
    wh = Warehouse(spark, source_dir)
    deliveries = {wh.run_id("delivery", [t]): read_table(spark, source_dir, t) for t in DELIVERIES}
    return marts.monthly_sales_mart(wh.bronze["crm_sales_details"], wh.run_id("monthly", ["crm_sales_details"]), deliveries,
                                    _store(spark, source_dir), wh.as_of)


def sales_incremental_append(spark: SparkSession, source_dir: str, delivery: str = "extract_lines") -> DataFrame:
    """Appends the delivered sales lines, cleaned, to the silver sales table."""
    wh = Warehouse(spark, source_dir)
    return merges.append_sales(wh.bronze["crm_sales_details"], wh.run_id("sales", ["crm_sales_details"]),
                               read_table(spark, source_dir, delivery), _store(spark, source_dir), uuid.uuid4().hex[:16], wh.as_of)


# -- streaming ---------------------------------------------------------------

def _stream_dirs(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    base = f"{warehouse_dir(spark, source_dir)}/streams/{name}"
    return f"{base}/output", f"{base}/checkpoint"


def _source_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    from .sources import table_path
    return streaming.stream_table(spark, table_path(source_dir, table), read_table(spark, source_dir, table).schema)


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the cleaning stream over every order line available and returns the silver rows."""
    sink, checkpoint = _stream_dirs(spark, source_dir, "silver_sales")
    streaming.silver_sales_stream(_source_stream(spark, source_dir, "crm_sales_details"), sink,
                                  checkpoint).awaitTermination()
    return spark.read.parquet(sink).drop("dwh_create_date")


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, source_dir, "daily_sales")
    streaming.daily_sales(_source_stream(spark, source_dir, "crm_sales_details"), sink, checkpoint).awaitTermination()
    return streaming.latest_per_key(spark, sink, ["order_date"])


def stream_arrival_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, source_dir, "arrival_counts")
    streaming.arrival_counts(_source_stream(spark, source_dir, "extract_lines"), sink, checkpoint).awaitTermination()
    return streaming.latest_per_key(spark, sink, ["source_file", "window_start"])


def stream_extract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    base, checkpoint = _stream_dirs(spark, source_dir, "extract_ingest")
    accepted, rejected = f"{base}/accepted", f"{base}/rejected"
    streaming.extract_ingest(_source_stream(spark, source_dir, "extract_lines"), accepted, rejected,
                             checkpoint).awaitTermination()
    return spark.read.parquet(accepted).drop(streaming.sales.BATCH_COLUMN)


def stream_silent_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follows both deliveries as one stream and returns the orders whose lines have stopped arriving."""
    sink, checkpoint = _stream_dirs(spark, source_dir, "silent_orders")
    first, second = [_source_stream(spark, source_dir, t) for t in DELIVERIES]
    streaming.order_arrivals(first.unionByName(second), sink, checkpoint).awaitTermination()
    return streaming.silent_orders(spark, sink)


# -- exploratory analytics ----------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(Warehouse(spark, source_dir).fact)


def approx_sales_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.approx_sales_quantiles_by_category(wh.fact, wh.dim_products)


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.heavy_hitter_products(Warehouse(spark, source_dir).silver["crm_sales_details"])


def stratified_sales_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.stratified_sales_sample(wh.fact, wh.dim_products)


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.frequent_product_sets(Warehouse(spark, source_dir).silver["crm_sales_details"])


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.customer_clusters(wh.fact, wh.as_of)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.monthly_sales_forecast(wh.fact, wh.dim_products)


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_weekday(Warehouse(spark, source_dir).fact)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate(Warehouse(spark, source_dir).fact)


def pareto_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pareto_customers(Warehouse(spark, source_dir).fact)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.sales_cube(wh.fact, wh.dim_customers, wh.dim_products)


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.sales_reconciliation(wh.bronze["crm_sales_details"], wh.fact)


def product_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.product_lifecycle(wh.bronze["crm_prd_info"], wh.silver["crm_sales_details"])


# -- customers over time, and how tables hang together -------------------------

def previous_price_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.previous_price_paid(Warehouse(spark, source_dir).silver["crm_sales_details"])


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return behaviour.time_to_next_order(wh.silver["crm_sales_details"], wh.as_of)


def customers_in_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a summary of each day's customers and estimates from these how many bought in any span of months."""
    wh, store = Warehouse(spark, source_dir), _store(spark, source_dir)
    run_id = wh.run_id("daily-customers", BRONZE_TABLES)
    path = store.committed_path("summaries", "daily_customers", run_id) or \
        store.write(behaviour.daily_customers(wh.fact), "summaries", "daily_customers", run_id)
    return behaviour.customers_in_any_period(store.open("summaries", "daily_customers", path))


def category_sales_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return behaviour.category_sales_breaks(wh.fact, wh.dim_products)


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.purchase_sequences(Warehouse(spark, source_dir).silver["crm_sales_details"])


def orphan_customer_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return discovery.orphan_customer_matches(Warehouse(spark, source_dir).silver)


def foreign_key_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return discovery.foreign_key_candidates(Warehouse(spark, source_dir).silver)


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return discovery.column_dependencies(Warehouse(spark, source_dir).bronze)
