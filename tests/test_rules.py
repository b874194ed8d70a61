"""Edge cases of the cleaning rules, joins and CSV parsing on small hand-made rows.

Every customer, product, sale and delivery line below is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import functions as sf
from starmart.plans import gold, silver
from starmart.sources.csv_lines import (
    accepted_rows, parse_lines, reject_reason, split_fields, typed_columns,
)

AS_OF = dt.datetime(2025, 1, 1)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# (sales, quantity, price) -> (sales out, price out, still inconsistent)
REPAIRS = [
    ((100, 2, 50), (100, 50, False)), ((None, 2, 50), (100, 50, False)), ((0, 2, 50), (100, 50, False)),
    ((-100, 2, 50), (100, 50, False)), ((90, 2, 50), (100, 50, False)), ((100, 2, -50), (100, 50, False)),
    ((100, 2, None), (100, 50, False)), ((101, 2, None), (101, 50, True)), ((90, 2, -50), (100, 45, True)),
    ((100, 2, 0), (0, 50, True)), ((None, 2, -50), (100, None, True)), ((None, 2, None), (None, None, True)),
    ((-7, 2, None), (None, -3, True)), ((100, 0, None), (100, None, True)), ((100, 0, 50), (0, 50, True)),
    ((100, None, 50), (100, 50, True)), ((100, -2, 50), (-100, 50, True)),
]


def test_sales_and_price_repair(spark):
    rows = [r[0] for r in REPAIRS]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    out = df.select(sf.repaired_sales("s", "q", "p").alias("s2"), F.col("q"),
                    sf.repaired_price("s", "q", "p").alias("p2")).select(
        "s2", "p2", sf.sales_inconsistent("s2", "q", "p2").alias("bad")).collect()
    assert [tuple(r) for r in out] == [r[1] for r in REPAIRS]


@pytest.mark.parametrize("fn,ddl,cases", [
    (sf.decode_marital_status, "string", {" s ": "Single", "M": "Married", "Single": "n/a", None: "n/a"}),
    (sf.decode_crm_gender, "string", {"f": "Female", "M ": "Male", "Female": "n/a", None: "n/a"}),
    (sf.decode_product_line, "string", {"m": "Mountain", "R ": "Road", "S": "Other Sales", " t": "Touring",
                                        "Z": "n/a"}),
    (sf.normalize_erp_gender, "string", {" female": "Female", "m": "Male", "": "n/a", None: "n/a"}),
    (sf.normalize_country, "string", {"de": "Germany", " usa ": "United States", " ": "n/a", None: "n/a",
                                      " france ": "france", "GERMANY": "GERMANY"}),
    (sf.category_id, "string", {"BI-RD-P-1": "BI_RD", "A-B": "A_B", None: None}),
    (sf.product_number, "string", {"BI-RD-P-1": "P-1", "BI-RD-P-1 ": "P-1 ", "A-B": ""}),
    (sf.strip_nas_prefix, "string", {"NASCU001": "CU001", "NASNAS1": "NAS1", " NAS1": " NAS1", "nasCU001": "CU001"}),
    (sf.remove_dashes, "string", {"CU-0-01": "CU001", "CU001": "CU001", None: None}),
    (sf.int_to_date, "int", {20240229: dt.date(2024, 2, 29), 20600101: dt.date(2060, 1, 1), 0: None,
                             2023011: None, None: None, 20230230: None, -2023011: None}),
    (sf.customer_id_from_text, "string", {"007": 7, " 11000 ": 11000, "-5": None, "C12": None, "1 2": None,
                                          None: None}),
])
def test_single_column_rules(spark, fn, ddl, cases):
    keys = list(cases)
    assert one_column(spark, keys, ddl, fn) == [cases[k] for k in keys]


def test_future_birth_dates_become_null(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),), (dt.date(1900, 1, 1),)],
                               "bdate date").withColumn("cid", F.lit("x")).withColumn("gen", F.lit("M"))
    out = [r.bdate for r in silver.silver_demographics(df, AS_OF).collect()]
    assert out == [dt.date(2025, 1, 1), None, dt.date(1900, 1, 1)]


CUSTOMERS_DDL = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                 "cst_marital_status string, cst_gndr string, cst_create_date date")


def test_customer_deduplication_keeps_earliest(spark):
    d = dt.date
    rows = [(1, "A", d(2020, 1, 1)), (1, "B", d(2021, 1, 1)), (2, "C", d(2020, 1, 1)), (2, "D", None),
            (3, "F", d(2020, 1, 1)), (3, "E", d(2020, 1, 1)), (None, "G", d(2020, 1, 1))]
    df = spark.createDataFrame([(i, k, " Ann ", "Lee ", "s", "f", c) for i, k, c in rows], CUSTOMERS_DDL)
    out = {r.cst_id: r for r in silver.silver_customers(df, AS_OF).collect()}
    assert {i: r.cst_key for i, r in out.items()} == {1: "A", 2: "D", 3: "E"}
    r = out[1]
    assert (r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr) == ("Ann", "Lee", "Single", "Female")
    assert r.dwh_create_date == AS_OF


PRODUCTS_DDL = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
CATEGORIES_DDL = "id string, cat string, subcat string, maintenance string"


def test_product_versions_and_keys(spark):
    t = dt.datetime
    rows = [(1, "BI-RD-P-1", t(2020, 1, 1)), (2, "BI-RD-P-1", t(2021, 1, 1)), (3, "AC-HE-P-1", t(2022, 1, 1)),
            (4, "BI-RD-P-2", t(2020, 6, 1)), (5, "BI-RD-P-2", t(2020, 6, 1)), (6, "BI-RD-P-3", None)]
    bronze = spark.createDataFrame([(i, k, f"n{i}", None, "R", s, t(1990, 1, 1)) for i, k, s in rows], PRODUCTS_DDL)
    cats = spark.createDataFrame([("BI_RD", "Bikes", "Road", "Yes"), ("AC_HE", "Acc", "Helmets", "No")],
                                 CATEGORIES_DDL)
    products = silver.silver_products(bronze, AS_OF)
    ends = {r.prd_id: r.prd_end_dt for r in products.collect()}
    assert ends == {1: dt.date(2020, 12, 31), 2: None, 3: None, 4: dt.date(2020, 5, 31), 5: None, 6: None}
    keys = {r.product_id: r.product_key for r in gold.dim_products(products, silver.silver_categories(cats, AS_OF))
            .collect()}
    assert keys == {6: 1, 5: 2, 2: 3, 3: 4}


def test_customer_dimension_and_fact_joins(spark):
    d = dt.date
    crm = spark.createDataFrame([
        (7, "CU007", "A", "B", "S", "M", d(2020, 1, 1)),
        (8, "CU008", "C", "D", "M", None, d(2020, 1, 1)),
        (9, "CU009", "E", "F", "M", None, d(2020, 1, 1)),
    ], CUSTOMERS_DDL)
    az = spark.createDataFrame([("NASCU007", d(1980, 1, 1), "Female"), ("CU008", d(1990, 1, 1), "F")],
                               "cid string, bdate date, gen string")
    loc = spark.createDataFrame([("CU-007", "DE"), ("CU-007", "US"), ("CU-008", "FR")], "cid string, cntry string")
    customers = gold.dim_customers(silver.silver_customers(crm, AS_OF), silver.silver_demographics(az, AS_OF),
                                   silver.silver_locations(loc, AS_OF))
    rows = sorted((r.customer_key, r.customer_id, r.country, r.gender, r.birthdate) for r in customers.collect())
    assert rows == [(1, 7, "Germany", "Male", d(1980, 1, 1)), (2, 7, "United States", "Male", d(1980, 1, 1)),
                    (3, 8, "FR", "Female", d(1990, 1, 1)), (4, 9, None, "n/a", None)]
    sales = spark.createDataFrame([("SO1", "P-1", "007"), ("SO2", "P-9", "x8"), ("SO3", "P-1", " 8")],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id string")
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        sales = sales.withColumn(c, F.lit(None).cast("date"))
    for c in ("sls_sales", "sls_quantity", "sls_price"):
        sales = sales.withColumn(c, F.lit(1))
    products = spark.createDataFrame([(5, "P-1 ")], "product_key bigint, product_number string")
    fact = gold.fact_sales(sales, products, customers)
    got = sorted((r.order_number, r.product_key, r.customer_key) for r in fact.collect())
    assert got == [("SO1", 5, 1), ("SO1", 5, 2), ("SO2", None, None), ("SO3", 5, 3)]


CSV_SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("day", T.DateType())])


@pytest.mark.parametrize("ending", ["", "\r"])
def test_csv_fields_are_typed_and_rejected_by_position(spark, ending):
    # Made-up delivery lines for the test, including malformed ones.
    cases = {
        "1, a ,2020-01-01": (None, (1, " a ", dt.date(2020, 1, 1))),
        "2,,": (None, (2, None, None)),
        '3,"q",2020-01-01': (None, (3, '"q"', dt.date(2020, 1, 1))),
        " 4 ,b,2020-01-01": (None, (4, "b", dt.date(2020, 1, 1))),
        "x,b,2020-01-01": ("bad_value", None),
        "5,a,2020-02-30": ("bad_value", None),
        "5,a,2020/01/01": ("bad_value", None),
        "5,a,2020-01-01 ": ("bad_value", None),
        "\t5,a,2020-01-01": ("bad_value", None),
        " ,a,2020-01-01": ("bad_value", None),
        "9," + "y" * 50 + ",": (None, (9, "y" * 50, None)),
        "99999999999,a,2020-01-01": ("bad_value", None),
        "6,a,2020-01-01,extra": ("field_count", None),
        "7,a": ("field_count", None),
        "": ("field_count", None),
        "8," + "y" * 51 + ",2020-01-01": ("too_long", None),
        "x," + "y" * 51 + ",2020-01-01": ("bad_value", None),
    }
    df = spark.createDataFrame([(line + ending,) for line in cases], "line string")
    fields = split_fields(F.col("line"))
    out = df.select("line", reject_reason(F.col("line"), fields, CSV_SCHEMA).alias("reason"),
                    F.struct(*typed_columns(fields, CSV_SCHEMA)).alias("row")).collect()
    for r in out:
        reason, row = cases[r.line.removesuffix("\r") if ending else r.line]
        assert r.reason == reason, r.line
        if reason is None:
            assert tuple(r.row) == row


def test_delivery_lines_route_to_tables_and_skip_headers(spark):
    # Made-up delivery for the test.
    rows = [
        ("source_erp/loc_A101/chunk-0.csv", 1, "cid,cntry"),
        ("source_erp/loc_A101/chunk-0.csv", 2, "CU-1,DE\r"),
        ("source_erp/loc_A101/chunk-0.csv", 3, "CU-2,US,extra"),
        ("source_erp/loc_A101/chunk-1.csv", 1, "cid,cntry\r"),
        ("source_erp/loc_A101/chunk-1.csv", 2, "CU-3,"),
        ("source_erp/unknown/chunk-0.csv", 2, "a,b"),
    ]
    df = spark.createDataFrame([(f, n, dt.datetime(2025, 1, 2), line) for f, n, line in rows],
                               "file_name string, line_no bigint, received_at timestamp, line string")
    parsed = parse_lines(df)
    assert sorted((r.file_name[-5:], r.line_no, r.table_name, r.reason) for r in parsed.collect()) == [
        ("0.csv", 2, "erp_loc_a101", None), ("0.csv", 3, "erp_loc_a101", "field_count"),
        ("1.csv", 2, "erp_loc_a101", None)]
    assert sorted(tuple(r) for r in accepted_rows(parsed, "erp_loc_a101").collect()) == [("CU-1", "DE"), ("CU-3", None)]


def test_customer_deduplication_can_keep_latest(spark):
    d = dt.date
    rows = [(1, "A", d(2020, 1, 1)), (1, "B", d(2021, 1, 1)), (2, "C", d(2020, 1, 1)), (2, "D", None)]
    df = spark.createDataFrame([(i, k, "x", "y", "S", "F", c) for i, k, c in rows], CUSTOMERS_DDL)
    out = {r.cst_id: r.cst_key for r in silver.silver_customers(df, AS_OF, keep="latest").collect()}
    assert out == {1: "B", 2: "C"}
