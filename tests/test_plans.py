"""Physical plans: no Python in the hot path, no shuffle where none is needed, pruned scans."""

import contextlib
import datetime as dt
import io
import re
import shutil

from starmart import jobs
from starmart.plans import quality, reports
from starmart.sources import read_bronze
from starmart.warehouse import Warehouse

from .conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def unwritten(spark) -> Warehouse:
    """A warehouse whose tables are plans over the source tables, not reads of what was written."""
    return Warehouse(spark, "", bronze=read_bronze(spark, data_dir("sf0.001")))


def test_row_wise_silver_tables_do_not_shuffle(spark):
    for name in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        p = plan(unwritten(spark).silver[name])
        assert "Exchange" not in p, name
        assert "Python" not in p and "ArrowEval" not in p, name


def test_fact_does_not_shuffle_the_sales_lines_for_small_dimensions(spark):
    p = plan(unwritten(spark).fact)
    assert p.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in p
    assert "Python" not in p


def test_sales_scan_reads_only_needed_columns(spark):
    p = plan(jobs.order_totals(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert len(schemas) == 1
    columns = {c.split(":")[0] for c in schemas[0].split(",")}
    assert columns == {"sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quntity", "sls_price"}


def test_filters_reach_the_scan(spark):
    p = plan(jobs.null_key_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(cst_id)]" in p


def test_bronze_and_silver_sales_checks_read_the_lines_once(spark):
    wh = unwritten(spark)
    frames = {"quality_report": quality.quality_report(wh.bronze, wh.silver, wh.as_of)}
    frames |= {name: getattr(jobs, name)(spark, data_dir("sf0.001")) for name in ("sales_inconsistencies", "date_order_violations")}
    for name, df in frames.items():
        p = plan(df)
        assert len(re.findall(r"Location: InMemoryFileIndex[^\n]*crm_sales_details", p)) == 1, name


def test_customer_deduplication_combines_rows_before_the_shuffle(spark):
    p = plan(unwritten(spark).silver["crm_cust_info"])
    physical = p.split("== Physical Plan ==")[-1]
    nodes = re.split(r"\n\((\d+)\) ", physical)
    numbered = {int(nodes[i]): nodes[i + 1] for i in range(1, len(nodes) - 1, 2)}
    partial = min(n for n, text in numbered.items() if "partial_min" in text)
    exchange = min(n for n, text in numbered.items() if text.startswith("Exchange"))
    assert partial < exchange


def test_sales_cube_copies_no_order_for_its_subtotals(spark):
    wh = unwritten(spark)
    p = plan(reports.sales_cube(wh.fact, wh.dim_customers, wh.dim_products))
    copying = re.findall(r"^\(\d+\) Expand.*?\n\n", p, re.M | re.S)
    assert len(copying) == 1 and "order_number" not in copying[0] and "customer_key" not in copying[0]


def test_customers_by_country_needs_no_order_lines(spark, tmp_path):
    for table in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"):
        shutil.copy(f"{data_dir('sf0.001')}/{table}.parquet", tmp_path)
    expected = reports.customers_by_country(unwritten(spark).dim_customers).collect()
    assert sorted(map(str, jobs.customers_by_country(spark, str(tmp_path)).collect())) == sorted(map(str, expected))


def test_lines_are_counted_by_digest_and_compared_in_full(spark):
    from starmart.plans import quality

    # Hashes skip NULLs, so the first two rows share a digest although they differ.
    rows = spark.createDataFrame([("a", None), (None, "a"), ("b", "c"), ("b", "c")], "x string, y string")
    found = quality.repeated_sales_lines({"crm_sales_details": rows})
    assert [tuple(r) for r in found.collect()] == [("b", "c", 2)]
    assert "xxhash64(x" in found._jdf.queryExecution().optimizedPlan().toString()


def test_unmatched_sales_need_no_sales_fact(spark, fresh_warehouse):
    from starmart import jobs
    from starmart.sources import SnapshotStore, warehouse_dir

    folder = data_dir("odd")
    assert jobs.unmatched_sales(spark, folder).count() > 0
    assert SnapshotStore(spark, warehouse_dir(spark, folder)).current_path("gold", "fact_sales") is None


def test_differences_pair_whole_rows_by_digest(spark):
    from starmart.plans.pipeline import _differences

    before = spark.createDataFrame([("a", None), ("b", "c"), ("b", "c")], "x string, y string")
    after = spark.createDataFrame([(None, "a"), ("b", "c")], "x string, y string")
    found = _differences(before, after, set())
    assert tuple(found.first()) == (3, 2, 2, 1)
    assert "xxhash64" in found._jdf.queryExecution().optimizedPlan().toString()


def test_customer_age_bands_store_no_star(spark, fresh_warehouse):
    from starmart.sources import SnapshotStore, warehouse_dir

    folder = data_dir("odd")
    assert jobs.customer_age_bands(spark, folder).count() > 0
    assert SnapshotStore(spark, warehouse_dir(spark, folder)).current_path("gold", "fact_sales") is None


def test_product_lifecycle_reads_the_lines_once(spark):
    found = jobs.product_lifecycle(spark, data_dir("odd"))
    assert found.count() > 0
    assert "sls_" not in found._jdf.queryExecution().optimizedPlan().toString()


FACT = "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int"


def test_product_report_counts_without_copying_lines(spark):
    day = dt.date(2024, 1, 31)
    fact = spark.createDataFrame([("a", 1, 7, day, 6, 2), ("a", 1, 8, None, 4, None), ("b", 1, None, None, None, None)], FACT)
    products = spark.createDataFrame([(1, "P", "Pedal", "Parts")], "product_key bigint, product_number string, product_name string, category string")
    found = reports.product_report(fact, products)
    assert [tuple(r) for r in found.collect()] == [(1, "P", "Pedal", "Parts", 2, 2, 10, 2, day, day, 5.0)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_return_candidates_count_only_lines_with_a_return(spark):
    rows = [("1", "A", 10, 20240101), ("1", "A", -10, 20240103), ("2", "A", 10, 20240101), ("3", "A", -10, 20240101)]
    lines = spark.createDataFrame(rows, "sls_cust_id string, sls_prd_key string, sls_sales int, sls_order_dt int")
    found = quality.return_candidates({"crm_sales_details": lines})
    assert [(r.sls_cust_id, r.amount, r.returned_lines, str(r.last_sale_date)) for r in found.collect()] == [("1", 10, 1, "2024-01-01")]
    assert "xxhash64(sls_cust_id" in found._jdf.queryExecution().optimizedPlan().toString()


def test_customer_report_counts_without_copying_lines(spark):
    day = dt.date(2024, 1, 31)
    fact = spark.createDataFrame([("a", 1, 7, day, 5, 1), ("a", 2, 7, None, None, 1), (None, 1, 7, dt.date(2024, 3, 1), 5, None),
                                  ("b", None, 8, None, None, None), ("b", 1, None, day, 5, 1)], FACT)
    found = reports.customer_report(fact, spark.createDataFrame([(7, "C7"), (8, "C8")], "customer_key bigint, customer_number string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, "C7", 1, 10, 2, 2, day, dt.date(2024, 3, 1), 2), (8, "C8", 1, None, None, 0, None, None, None)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
