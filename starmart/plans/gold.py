"""Gold layer: the customer and product dimensions and the sales fact.

Surrogate keys are positions in a sort order, so the three tables are always
built together from one silver snapshot. The dimensions are numbered by
:func:`~starmart.operators.dense_number`, which checkpoints them; the fact then
looks both keys up with size-checked joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import customer_id_from_text, join_key, resolve_gender
from ..operators import dense_number, left_lookup

CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "category", "sub_category", "maintenance")


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender and country; every matching ERP row
    yields a row of its own, and unmatched customers keep NULLs."""
    demo = demographics.select(join_key("cid").alias("_cid"), F.col("bdate"), F.col("gen").alias("_erp_gen"))
    loc = locations.select(join_key("cid").alias("_cid"), F.col("cntry"))
    joined = left_lookup(customers, demo, join_key("cst_key"), "_cid")
    joined = left_lookup(joined, loc, join_key("cst_key"), "_cid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_gender("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..N by id, country, gender and birth date."""
    return dense_number(enrich_customers(customers, demographics, locations),
                        [F.col(c).asc_nulls_first() for c in CUSTOMER_KEY_ORDER], "customer_key")


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no validity end) with their category attributes."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(join_key("id").alias("_id"), "cat", "subcat", "maintenance")
    joined = left_lookup(current, cats, join_key("cat_id"), "_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered 1..N by start date, product number and id, then category."""
    return dense_number(current_products(products, categories),
                        [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER], "product_key")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver order lines with the two surrogate keys in place of the natural keys.

    The current product version's key is used whatever the order date. A text
    customer id matches when it reads as a whole number.
    """
    prod = products.select(join_key("product_number").alias("_pn"), "product_key")
    cust = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    fact = left_lookup(sales, prod, join_key("sls_prd_key"), "_pn")
    fact = left_lookup(fact, cust, customer_id_from_text("sls_cust_id"), "_cid")
    return fact.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("order_ship_date"),
        F.col("sls_due_dt").alias("order_due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold tables from the six silver tables, always together."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return {
        "dim_customers": customers,
        "dim_products": products,
        "fact_sales": fact_sales(silver["crm_sales_details"], products, customers),
    }


# Reference SQL (DuckDB) over the bronze tables, as used by the tests.
def _silver_ctes() -> str:
    from . import silver as s
    return (f"sc AS ({s.SILVER_CUSTOMERS_SQL}), sp AS ({s.SILVER_PRODUCTS_SQL}), "
            f"ss AS ({s.SILVER_SALES_SQL}), sd AS ({s.SILVER_DEMOGRAPHICS_SQL}), "
            f"sl AS ({s.SILVER_LOCATIONS_SQL}), sk AS ({s.SILVER_CATEGORIES_SQL})")


_DIM_CUSTOMERS_BODY = """
dc_rows AS (
  SELECT sc.cst_id AS customer_id, sc.cst_key AS customer_number, sc.cst_firstname AS first_name,
    sc.cst_lastname AS last_name, sl.cntry AS country, sc.cst_marital_status AS marital_status,
    coalesce(nullif(sc.cst_gndr, 'n/a'), sd.gen, 'n/a') AS gender, sd.bdate AS birthdate,
    sc.cst_create_date AS create_date
  FROM sc LEFT JOIN sd ON upper(rtrim(sc.cst_key, ' ')) = upper(rtrim(sd.cid, ' '))
  LEFT JOIN sl ON upper(rtrim(sc.cst_key, ' ')) = upper(rtrim(sl.cid, ' '))),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST, gender NULLS FIRST,
      birthdate NULLS FIRST) AS BIGINT) AS customer_key, * FROM dc_rows)
"""

_DIM_PRODUCTS_BODY = """
dp_rows AS (
  SELECT sp.prd_id AS product_id, sp.prd_key AS product_number, sp.prd_nm AS product_name,
    sp.cat_id AS category_id, sk.cat AS category, sk.subcat AS sub_category, sk.maintenance,
    sp.prd_cost AS product_cost, sp.prd_line AS product_line, sp.prd_start_dt AS start_date
  FROM sp LEFT JOIN sk ON upper(rtrim(sp.cat_id, ' ')) = upper(rtrim(sk.id, ' '))
  WHERE sp.prd_end_dt IS NULL),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
      product_id NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST, maintenance NULLS FIRST)
      AS BIGINT) AS product_key, * FROM dp_rows)
"""

_FACT_SALES_BODY = """
fact_sales AS (
  SELECT ss.sls_ord_num AS order_number, p.product_key, c.customer_key, ss.sls_order_dt AS order_date,
    ss.sls_ship_dt AS order_ship_date, ss.sls_due_dt AS order_due_date, ss.sls_sales AS sales_amount,
    ss.sls_quantity AS quantity, ss.sls_price AS price
  FROM ss
  LEFT JOIN dim_products p ON upper(rtrim(ss.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON c.customer_id = CASE WHEN regexp_full_match(trim(ss.sls_cust_id, ' '), '[0-9]+')
      THEN TRY_CAST(trim(ss.sls_cust_id, ' ') AS BIGINT) END)
"""


def star_sql(select: str) -> str:
    """A DuckDB query over the bronze tables with the silver and gold tables as named CTEs."""
    return (f"WITH {_silver_ctes()}, {_DIM_CUSTOMERS_BODY}, {_DIM_PRODUCTS_BODY}, {_FACT_SALES_BODY}\n"
            f"{select}")


DIM_CUSTOMERS_SQL = star_sql("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = star_sql("SELECT * FROM dim_products")
FACT_SALES_SQL = star_sql("SELECT * FROM fact_sales")
