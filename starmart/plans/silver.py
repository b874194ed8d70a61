"""Silver layer: the six cleaned tables, one pure DataFrame function each.

Every builder takes the bronze DataFrame and the run's ``as_of`` timestamp,
which stamps ``dwh_create_date`` and bounds birth dates. Only the customer and
product builds shuffle (one grouping or window each); the other four are single
projections that run inside the scan's stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    category_id, decode_crm_gender, decode_marital_status, decode_product_line, int_to_date, join_key,
    normalize_country, normalize_erp_gender, product_number, remove_dashes, repaired_price, repaired_sales,
    strip_nas_prefix, trim_spaces,
)
from ..operators import first_per_key, validity_end

# Order that picks the customer record kept per id: earliest creation date
# (NULL first), then the remaining columns.
CUSTOMER_KEEP_ORDER = ("cst_create_date", "cst_key", "cst_firstname", "cst_lastname",
                       "cst_marital_status", "cst_gndr")


def as_of_literal(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def silver_customers(bronze: DataFrame, as_of: dt.datetime, keep: str = "earliest") -> DataFrame:
    """Drops rows without an id, keeps one record per id, trims names, decodes codes.

    ``keep='earliest'`` (the warehouse's rule) keeps the record with the
    earliest creation date, a missing date counting as earliest;
    ``keep='latest'`` keeps the most recent one, a missing date counting as oldest."""
    if keep not in ("earliest", "latest"):
        raise ValueError("keep must be 'earliest' or 'latest'")
    kept = first_per_key(bronze.where(F.col("cst_id").isNotNull()), "cst_id", CUSTOMER_KEEP_ORDER,
                         last=keep == "latest")
    return clean_customers(kept, as_of)


def clean_customers(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Row-wise part of the customer cleaning (names and codes), no deduplication."""
    return rows.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        as_of_literal(as_of).alias("dwh_create_date"),
    )


def product_version_order() -> tuple[Column, list[Column]]:
    """Partition and order of a product's versions: same raw key (case and trailing
    spaces ignored), by raw start (NULL first), then version id."""
    return join_key("prd_key"), [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]


def silver_products(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Splits the key, defaults costs, decodes lines and derives each version's end."""
    partition, order = product_version_order()
    return bronze.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        validity_end(F.col("prd_start_dt"), partition, order).alias("prd_end_dt"),
        as_of_literal(as_of).alias("dwh_create_date"),
    )


def clean_sales_expressions() -> dict[str, Column]:
    """The silver sales values as expressions over the raw bronze columns, by name."""
    s, q, p = "sls_sales", "sls_quntity", "sls_price"
    return {
        "sls_ord_num": F.col("sls_ord_num"),
        "sls_prd_key": F.col("sls_prd_key"),
        "sls_cust_id": F.col("sls_cust_id"),
        "sls_order_dt": int_to_date("sls_order_dt"),
        "sls_ship_dt": int_to_date("sls_ship_dt"),
        "sls_due_dt": int_to_date("sls_due_dt"),
        "sls_sales": repaired_sales(s, q, p),
        "sls_quantity": F.col(q),
        "sls_price": repaired_price(s, q, p),
    }


def clean_sales_columns() -> list[Column]:
    """The silver sales projection over raw bronze columns, without the load stamp."""
    return [expr.alias(name) for name, expr in clean_sales_expressions().items()]


def silver_sales(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Integer dates to dates; sales and price repaired from the raw values in one projection."""
    return bronze.select(*clean_sales_columns(), as_of_literal(as_of).alias("dwh_create_date"))


def silver_demographics(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Strips the ``NAS`` prefix, nulls birth dates after ``as_of``, normalises gender."""
    return bronze.select(
        strip_nas_prefix("cid").alias("cid"),
        F.when(F.col("bdate") <= as_of_literal(as_of), F.col("bdate")).alias("bdate"),
        normalize_erp_gender("gen").alias("gen"),
        as_of_literal(as_of).alias("dwh_create_date"),
    )


def silver_locations(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Removes dashes from customer numbers and standardises country names."""
    return bronze.select(
        remove_dashes("cid").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        as_of_literal(as_of).alias("dwh_create_date"),
    )


def silver_categories(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Copies the category table unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance", as_of_literal(as_of).alias("dwh_create_date"))


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


class SilverTables(Mapping):
    """The six silver tables, each derived from its bronze table when first used."""

    def __init__(self, bronze: Mapping[str, DataFrame], as_of: dt.datetime):
        self._bronze, self._as_of = bronze, as_of
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = BUILDERS[name](self._bronze[name], self._as_of)
        return self._built[name]

    def __iter__(self):
        return iter(BUILDERS)

    def __len__(self) -> int:
        return len(BUILDERS)


def build_silver(bronze: Mapping[str, DataFrame], as_of: dt.datetime) -> Mapping[str, DataFrame]:
    """All six silver tables from the six bronze tables, built on first use."""
    return SilverTables(bronze, as_of)


# Reference SQL (DuckDB) for each silver table over the bronze tables of the
# same names, as used by the tests.
SILVER_CUSTOMERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST,
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
  cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM ranked WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
  coalesce(prd_cost, 0) AS prd_cost,
  CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
    WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
  CAST(prd_start_dt AS DATE) AS prd_start_dt,
  CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
"""

SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
  CASE WHEN sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
    THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
  CASE WHEN sls_ship_dt <> 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
    THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
  CASE WHEN sls_due_dt <> 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
    THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
  CASE WHEN sls_sales IS NULL OR sls_sales <= 0
      OR (sls_quntity IS NOT NULL AND sls_price IS NOT NULL AND sls_sales <> sls_quntity * abs(sls_price))
    THEN sls_quntity * abs(sls_price) ELSE sls_sales END AS sls_sales,
  sls_quntity AS sls_quantity,
  CASE WHEN sls_price > 0 THEN sls_price
    ELSE CAST(sls_sales // nullif(sls_quntity, 0) AS INTEGER) END AS sls_price,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
  CASE WHEN bdate <= TIMESTAMP '2025-01-01 00:00:00' THEN bdate END AS bdate,
  CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
       WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
  CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
       WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
       ELSE trim(cntry, ' ') END AS cntry,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
"""


def silver_sql(select: str) -> str:
    """A DuckDB query over the bronze tables with the six silver tables as CTEs
    ``sc`` (customers), ``sp`` (products), ``ss`` (sales), ``sd`` (demographics),
    ``sl`` (locations) and ``sk`` (categories)."""
    return (f"WITH sc AS ({SILVER_CUSTOMERS_SQL}), sp AS ({SILVER_PRODUCTS_SQL}), ss AS ({SILVER_SALES_SQL}), "
            f"sd AS ({SILVER_DEMOGRAPHICS_SQL}), sl AS ({SILVER_LOCATIONS_SQL}), sk AS ({SILVER_CATEGORIES_SQL})\n"
            f"{select}")
