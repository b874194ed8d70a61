"""Data-quality checks of the raw and cleaned layers, and the report that counts them.

Every check returns the offending rows (or groups) as a DataFrame, so a data
team can look at them; :func:`quality_report` counts all of them with one
aggregate per table. Checks over the silver layer are expected to return rows
for costs, validity ranges, dates and amounts: cleaning is deliberately narrower
than checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    bad_cost, bad_int_date, birthdate_out_of_range, customer_id_from_text, date_to_int, int_to_date, join_key,
    null_key, order_after_ship_or_due, sales_inconsistent, starts_after_end, untrimmed,
)
from ..operators import column_profile, distinct_values, duplicate_keys, key_counts, left_lookup, union_all
from ..schemas import BRONZE_TABLES
from ..sources import ensure_checkpoint_dir
from .silver import clean_sales_expressions

Layers = dict[str, DataFrame]


def _tag(df: DataFrame, **values: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in values.items()], "*")


def key_profile(bronze: Layers, silver: Layers) -> DataFrame:
    """Rows, non-NULL ids and distinct ids of the customer table before and after cleaning."""
    return union_all([
        _tag(key_counts(bronze["crm_cust_info"], "cst_id"), layer="bronze", table_name="crm_cust_info"),
        _tag(key_counts(silver["crm_cust_info"], "cst_id"), layer="silver", table_name="crm_cust_info"),
    ])


def duplicate_key_groups(bronze: Layers, silver: Layers) -> DataFrame:
    """Repeated primary keys (and the NULL key) of customers and products."""
    return union_all([
        _tag(duplicate_keys(bronze["crm_cust_info"], "cst_id"), layer="bronze", table_name="crm_cust_info"),
        _tag(duplicate_keys(silver["crm_cust_info"], "cst_id"), layer="silver", table_name="crm_cust_info"),
        _tag(duplicate_keys(bronze["crm_prd_info"], "prd_id"), layer="bronze", table_name="crm_prd_info"),
    ])


# (table, column, also on silver) of the coded columns whose domains are reviewed.
CODED_COLUMNS = (
    ("crm_cust_info", "cst_gndr", True),
    ("crm_cust_info", "cst_marital_status", True),
    ("crm_prd_info", "prd_line", True),
    ("erp_cust_az12", "gen", True),
    ("erp_loc_a101", "cntry", True),
    ("erp_px_cat_g1v2", "cat", False),
)


def coded_domains(bronze: Layers, silver: Layers) -> DataFrame:
    """The exact domain of each coded column, before and after cleaning."""
    frames = []
    for table, column, on_silver in CODED_COLUMNS:
        layers = [("bronze", bronze)] + ([("silver", silver)] if on_silver else [])
        for layer, tables in layers:
            frames.append(_tag(distinct_values(tables[table], column), layer=layer, table_name=table,
                               column_name=column))
    return union_all(frames)


def preview_rows(table: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` arbitrary rows for a quick look; no order is implied."""
    return table.limit(n)


def null_key_rows(customers: DataFrame) -> DataFrame:
    return customers.where(null_key("cst_id"))


def whitespace_rows(bronze: Layers, silver: Layers) -> DataFrame:
    """Values with leading or trailing spaces in last names and maintenance flags."""
    scopes = [
        ("bronze", bronze["crm_cust_info"], "crm_cust_info", "cst_lastname"),
        ("silver", silver["crm_cust_info"], "crm_cust_info", "cst_lastname"),
        ("bronze", bronze["erp_px_cat_g1v2"], "erp_px_cat_g1v2", "maintenance"),
    ]
    return union_all([
        df.where(untrimmed(column)).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).alias("value"))
        for layer, df, table, column in scopes
    ])


def bad_cost_rows(bronze: Layers, silver: Layers) -> DataFrame:
    return union_all([
        bronze["crm_prd_info"].where(bad_cost("prd_cost")).select(F.lit("bronze").alias("layer"), "prd_id", "prd_cost"),
        silver["crm_prd_info"].where(bad_cost("prd_cost")).select(F.lit("silver").alias("layer"), "prd_id", "prd_cost"),
    ])


def invalid_validity_ranges(silver: Layers) -> DataFrame:
    products = silver["crm_prd_info"]
    return products.where(starts_after_end("prd_start_dt", "prd_end_dt")).drop("dwh_create_date")


def bad_due_dates(bronze: Layers) -> DataFrame:
    return bronze["crm_sales_details"].where(bad_int_date("sls_due_dt"))


def sales_in_both_layers(raw_sales: DataFrame, columns: dict[str, tuple]) -> DataFrame:
    """Each raw sales line twice, as bronze values and as cleaned silver values,
    from one scan: ``layer`` plus, per name, (bronze expression, silver expression).

    Silver sales are a row-wise cleaning of bronze, so checks over both layers
    need not read the largest table twice."""
    bronze = F.struct(F.lit("bronze").alias("layer"), *[b.alias(n) for n, (b, _) in columns.items()])
    silver_ = F.struct(F.lit("silver").alias("layer"), *[v.alias(n) for n, (_, v) in columns.items()])
    return raw_sales.select(F.inline(F.array(bronze, silver_)))


def _dates_in_both_layers(raw_sales: DataFrame) -> DataFrame:
    cleaned = clean_sales_expressions()
    keys = {k: (F.col(k), F.col(k)) for k in ("sls_ord_num", "sls_prd_key", "sls_cust_id")}
    dates = {out: (F.col(raw), date_to_int(cleaned[raw]))
             for out, raw in (("order_dt", "sls_order_dt"), ("ship_dt", "sls_ship_dt"), ("due_dt", "sls_due_dt"))}
    return sales_in_both_layers(raw_sales, {**keys, **dates})


def date_order_violations(bronze: Layers, silver: Layers) -> DataFrame:
    """Order dates after ship or due dates: raw integers on bronze, cleaned dates on
    silver (compared as ``yyyyMMdd`` numbers, which order like the dates)."""
    both = _dates_in_both_layers(bronze["crm_sales_details"])
    return both.where(order_after_ship_or_due("order_dt", "ship_dt", "due_dt"))


def _amounts_in_both_layers(raw_sales: DataFrame) -> DataFrame:
    cleaned = clean_sales_expressions()
    return sales_in_both_layers(raw_sales, {
        "sls_sales": (F.col("sls_sales"), cleaned["sls_sales"]),
        "sls_quantity": (F.col("sls_quntity"), cleaned["sls_quantity"]),
        "sls_price": (F.col("sls_price"), cleaned["sls_price"]),
    })


def sales_inconsistencies(bronze: Layers, silver: Layers) -> DataFrame:
    """Lines whose amount, quantity and price disagree, sorted for review."""
    flagged = _amounts_in_both_layers(bronze["crm_sales_details"]).where(
        sales_inconsistent("sls_sales", "sls_quantity", "sls_price"))
    return flagged.orderBy(*[F.col(c).asc_nulls_first() for c in ("layer", "sls_sales", "sls_quantity", "sls_price")])


def birthdate_out_of_range_rows(bronze: Layers, as_of: dt.datetime) -> DataFrame:
    return bronze["erp_cust_az12"].where(birthdate_out_of_range("bdate", as_of))


def unmatched_sales(silver: Layers, gold: Layers) -> DataFrame:
    """Cleaned lines that match no current product or no customer of the star.

    Each key is first looked for once. Only the keys that the dimensions lack, usually
    few, then meet the lines, so these are not shuffled however large the dimensions are."""
    sales = silver["crm_sales_details"].select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", join_key("sls_prd_key").alias("_product"), customer_id_from_text("sls_cust_id").alias("_customer"))
    ensure_checkpoint_dir(sales.sparkSession)
    known = {"_product": gold["dim_products"].select(join_key("product_number").alias("_product")),
             "_customer": gold["dim_customers"].select(F.col("customer_id").alias("_customer"))}
    flagged = sales
    for key, dimension in known.items():
        lacking = sales.select(key).where(F.col(key).isNotNull()).distinct().join(dimension, key, "left_anti")
        flagged = left_lookup(flagged, lacking.withColumn(f"{key}_lacks", F.lit(True)).checkpoint(), F.col(key), key)
    return flagged.select(
        F.col("sls_ord_num").alias("order_number"), "sls_prd_key", "sls_cust_id",
        (F.col("_product").isNull() | F.col("_product_lacks").isNotNull()).alias("missing_product"),
        (F.col("_customer").isNull() | F.col("_customer_lacks").isNotNull()).alias("missing_customer")) \
        .where(F.col("missing_product") | F.col("missing_customer"))


def orphan_erp_customers(silver: Layers) -> DataFrame:
    """ERP demographic and location rows whose customer number matches no CRM customer."""
    crm = silver["crm_cust_info"].select(join_key("cst_key").alias("_k"))
    frames = []
    for table in ("erp_cust_az12", "erp_loc_a101"):
        erp = silver[table].select(F.col("cid"), join_key("cid").alias("_k"))
        frames.append(erp.join(crm, "_k", "left_anti").select(F.lit(table).alias("source_table"), "cid"))
    return union_all(frames)


def unknown_category_products(silver: Layers, bronze: Layers) -> DataFrame:
    """Product versions whose category id matches no category."""
    cats = bronze["erp_px_cat_g1v2"].select(join_key("id").alias("_k"))
    products = silver["crm_prd_info"].select("prd_id", "prd_key", "cat_id", join_key("cat_id").alias("_k"))
    return products.join(cats, "_k", "left_anti").select("prd_id", "prd_key", "cat_id")


def join_fanout_keys(silver: Layers, bronze: Layers) -> DataFrame:
    """Lookup-side join keys that match several rows and so multiply gold rows."""
    scopes = [
        ("erp_cust_az12", silver["erp_cust_az12"], "cid"),
        ("erp_loc_a101", silver["erp_loc_a101"], "cid"),
        ("erp_px_cat_g1v2", bronze["erp_px_cat_g1v2"], "id"),
        ("crm_prd_info", silver["crm_prd_info"].where(F.col("prd_end_dt").isNull()), "prd_key"),
    ]
    frames = []
    for table, df, column in scopes:
        keys = df.select(join_key(column).alias("join_key")).where(F.col("join_key").isNotNull())
        counted = keys.groupBy("join_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        frames.append(counted.select(F.lit(table).alias("source_table"), "join_key", "n"))
    return union_all(frames)


def repeated_sales_lines(bronze: Layers) -> DataFrame:
    """Raw order lines delivered more than once, identical in every column.

    Lines are first counted by a digest, which takes far less memory than whole lines.
    Those whose digest occurs again are then compared in full."""
    sales = bronze["crm_sales_details"]
    ensure_checkpoint_dir(sales.sparkSession)
    digest = F.xxhash64(*sales.columns)
    again = sales.groupBy(digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") > 1)
    counted = left_lookup(sales, again.checkpoint(), digest, "_digest").where(F.col("_lines").isNotNull()) \
        .groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def return_candidates(bronze: Layers) -> DataFrame:
    """Days on which a customer has lines that look like returns: the negative amount of an
    earlier or same-day line for the same product.

    Only lines that share customer, product and amount with a negative line are kept;
    a digest tells them apart, and the few that share just the digest have no return.
    They are then counted per day, so that a customer who buys a product all the
    time is a row per day to the window, however many lines there are."""
    lines = bronze["crm_sales_details"].where(F.col("sls_sales") != 0).select(
        "sls_cust_id", "sls_prd_key", F.abs(F.col("sls_sales").cast("bigint")).alias("amount"),
        int_to_date("sls_order_dt").alias("order_date"), (F.col("sls_sales") < 0).alias("returned")).dropna()
    key = ["sls_cust_id", "sls_prd_key", "amount"]
    ensure_checkpoint_dir(lines.sparkSession)
    digest = F.xxhash64(*key)
    returned = lines.where("returned").select(digest.alias("_digest"), F.lit(True).alias("_matches")).distinct()
    days = left_lookup(lines, returned.checkpoint(), digest, "_digest").where("_matches").groupBy(*key, "order_date").agg(
        F.count_if("returned").alias("returned_lines"), F.bool_or(~F.col("returned")).alias("sold"))
    so_far = Window.partitionBy(*key).orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("last_sale_date", F.max(F.when(F.col("sold"), F.col("order_date"))).over(so_far)) \
        .where((F.col("returned_lines") > 0) & F.col("last_sale_date").isNotNull()).drop("sold")


def column_null_profile(bronze: Layers) -> DataFrame:
    """Nulls, blanks, padded and distinct values of every column of the six raw tables."""
    return union_all([column_profile(bronze[name], name) for name in BRONZE_TABLES])


def gender_conflicts(silver: Layers) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree."""
    known = ["Male", "Female"]
    crm = silver["crm_cust_info"].where(F.col("cst_gndr").isin(known)) \
        .select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"), join_key("cst_key").alias("_k"))
    erp = silver["erp_cust_az12"].where(F.col("gen").isin(known)) \
        .select(F.col("gen").alias("erp_gender"), join_key("cid").alias("_k"))
    return crm.join(erp, "_k").where(F.col("crm_gender") != F.col("erp_gender")) \
        .select("cst_id", "cst_key", "crm_gender", "erp_gender")


def _counts(df: DataFrame, layer: str, table: str, checks: dict) -> DataFrame:
    """One aggregate over ``df`` counting each predicate; one output row per check."""
    return _layered_counts(df, table, {(layer, name): pred for name, pred in checks.items()})


def _layered_counts(df: DataFrame, table: str, checks: dict) -> DataFrame:
    """One aggregate over ``df`` counting predicates keyed by (layer, check name)."""
    names = {key: f"_c{i}" for i, key in enumerate(checks)}
    wide = df.agg(*[F.count_if(pred).alias(names[key]) for key, pred in checks.items()])
    rows = [F.struct(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                     F.lit(name).alias("check_name"), F.col(names[(layer, name)]).cast("bigint").alias("violations"))
            for layer, name in checks]
    return wide.select(F.inline(F.array(*rows)))


def _duplicate_count(df: DataFrame, key: str, layer: str, table: str) -> DataFrame:
    groups = duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("violations"))
    return groups.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                         F.lit("duplicate_key").alias("check_name"), F.col("violations").cast("bigint"))


def _sales_counts(raw_sales: DataFrame) -> DataFrame:
    """Bronze and silver sales checks counted in one pass over the raw lines."""
    cleaned = clean_sales_expressions()
    c = {k: F.col(k) for k in ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quntity", "sls_price")}
    return _layered_counts(raw_sales, "crm_sales_details", {
        ("bronze", "bad_due_date"): bad_int_date(c["sls_due_dt"]),
        ("bronze", "date_order"): order_after_ship_or_due(c["sls_order_dt"], c["sls_ship_dt"], c["sls_due_dt"]),
        ("bronze", "sales_inconsistent"): sales_inconsistent(c["sls_sales"], c["sls_quntity"], c["sls_price"]),
        ("silver", "date_order"): order_after_ship_or_due(
            cleaned["sls_order_dt"], cleaned["sls_ship_dt"], cleaned["sls_due_dt"]),
        ("silver", "sales_inconsistent"): sales_inconsistent(
            cleaned["sls_sales"], cleaned["sls_quantity"], cleaned["sls_price"]),
    })


def quality_report(bronze: Layers, silver: Layers, as_of: dt.datetime) -> DataFrame:
    """Violations per layer, table and check: 17 rows, zero counts included."""
    frames = [
        _counts(bronze["crm_cust_info"], "bronze", "crm_cust_info",
                {"null_key": null_key("cst_id"), "untrimmed_lastname": untrimmed("cst_lastname")}),
        _duplicate_count(bronze["crm_cust_info"], "cst_id", "bronze", "crm_cust_info"),
        _counts(silver["crm_cust_info"], "silver", "crm_cust_info",
                {"null_key": null_key("cst_id"), "untrimmed_lastname": untrimmed("cst_lastname")}),
        _duplicate_count(silver["crm_cust_info"], "cst_id", "silver", "crm_cust_info"),
        _duplicate_count(bronze["crm_prd_info"], "prd_id", "bronze", "crm_prd_info"),
        _counts(bronze["crm_prd_info"], "bronze", "crm_prd_info", {"bad_cost": bad_cost("prd_cost")}),
        _counts(silver["crm_prd_info"], "silver", "crm_prd_info",
                {"bad_cost": bad_cost("prd_cost"), "start_after_end": starts_after_end("prd_start_dt", "prd_end_dt")}),
        _sales_counts(bronze["crm_sales_details"]),
        _counts(bronze["erp_cust_az12"], "bronze", "erp_cust_az12",
                {"birthdate_out_of_range": birthdate_out_of_range("bdate", as_of)}),
        _counts(bronze["erp_px_cat_g1v2"], "bronze", "erp_px_cat_g1v2",
                {"untrimmed_maintenance": untrimmed("maintenance")}),
    ]
    return union_all(frames)


# Reference SQL (DuckDB) over the bronze tables, as used by the tests.
def _sql():
    from .gold import star_sql
    from .silver import silver_sql
    return silver_sql, star_sql


_silver_sql, _star_sql = _sql()

KEY_PROFILE_SQL = _silver_sql("""
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS total_rows, count(cst_id) AS non_null_keys,
  count(DISTINCT cst_id) AS distinct_keys FROM crm_cust_info
UNION ALL
SELECT 'silver', 'crm_cust_info', count(*), count(cst_id), count(DISTINCT cst_id) FROM sc
""")

DUPLICATE_KEYS_SQL = _silver_sql("""
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, cst_id AS key_value, count(*) AS n FROM crm_cust_info
  GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'silver', 'crm_cust_info', cst_id, count(*) FROM sc GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'bronze', 'crm_prd_info', prd_id, count(*) FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
""")

DISTINCT_VALUES_SQL = _silver_sql("""
SELECT DISTINCT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value FROM crm_cust_info
UNION ALL SELECT DISTINCT 'silver', 'crm_cust_info', 'cst_gndr', cst_gndr FROM sc
UNION ALL SELECT DISTINCT 'bronze', 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
UNION ALL SELECT DISTINCT 'silver', 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM sc
UNION ALL SELECT DISTINCT 'bronze', 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
UNION ALL SELECT DISTINCT 'silver', 'crm_prd_info', 'prd_line', prd_line FROM sp
UNION ALL SELECT DISTINCT 'bronze', 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
UNION ALL SELECT DISTINCT 'silver', 'erp_cust_az12', 'gen', gen FROM sd
UNION ALL SELECT DISTINCT 'bronze', 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
UNION ALL SELECT DISTINCT 'silver', 'erp_loc_a101', 'cntry', cntry FROM sl
UNION ALL SELECT DISTINCT 'bronze', 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
""")

NULL_KEY_ROWS_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NULL"

WHITESPACE_ROWS_SQL = _silver_sql("""
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value
  FROM crm_cust_info WHERE cst_lastname <> trim(cst_lastname, ' ')
UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_lastname', cst_lastname FROM sc
  WHERE cst_lastname <> trim(cst_lastname, ' ')
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
  WHERE maintenance <> trim(maintenance, ' ')
""")

BAD_COST_ROWS_SQL = _silver_sql("""
SELECT 'bronze' AS layer, prd_id, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
UNION ALL SELECT 'silver', prd_id, prd_cost FROM sp WHERE prd_cost < 0 OR prd_cost IS NULL
""")

INVALID_VALIDITY_RANGES_SQL = _silver_sql("""
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM sp
WHERE prd_start_dt > prd_end_dt
""")

BAD_DUE_DATES_SQL = """
SELECT * FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""

DATE_ORDER_VIOLATIONS_SQL = _silver_sql("""
SELECT 'bronze' AS layer, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt AS order_dt, sls_ship_dt AS ship_dt,
  sls_due_dt AS due_dt FROM crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
UNION ALL
SELECT 'silver', sls_ord_num, sls_prd_key, sls_cust_id,
  CAST(strftime(sls_order_dt, '%Y%m%d') AS INTEGER), CAST(strftime(sls_ship_dt, '%Y%m%d') AS INTEGER),
  CAST(strftime(sls_due_dt, '%Y%m%d') AS INTEGER) FROM ss
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
""")

SALES_INCONSISTENCIES_SQL = _silver_sql("""
SELECT * FROM (
  SELECT 'bronze' AS layer, sls_sales, sls_quntity AS sls_quantity, sls_price FROM crm_sales_details
  UNION ALL SELECT 'silver', sls_sales, sls_quantity, sls_price FROM ss) t
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <> sls_quantity * sls_price
  OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY layer, sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
""")

BIRTHDATE_OUT_OF_RANGE_SQL = """
SELECT * FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > TIMESTAMP '2025-01-01 00:00:00'
"""

UNMATCHED_SALES_SQL = _star_sql("""
SELECT * FROM (
  SELECT ss.sls_ord_num AS order_number, ss.sls_prd_key, ss.sls_cust_id,
    NOT EXISTS (SELECT 1 FROM dim_products p
                WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(ss.sls_prd_key, ' '))) AS missing_product,
    NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = CASE
        WHEN regexp_full_match(trim(ss.sls_cust_id, ' '), '[0-9]+')
        THEN TRY_CAST(trim(ss.sls_cust_id, ' ') AS BIGINT) END) AS missing_customer
  FROM ss) flags
WHERE missing_product OR missing_customer
""")

ORPHAN_ERP_CUSTOMERS_SQL = _silver_sql("""
SELECT 'erp_cust_az12' AS source_table, cid FROM sd
WHERE NOT EXISTS (SELECT 1 FROM sc WHERE upper(rtrim(sc.cst_key, ' ')) = upper(rtrim(sd.cid, ' ')))
UNION ALL
SELECT 'erp_loc_a101', cid FROM sl
WHERE NOT EXISTS (SELECT 1 FROM sc WHERE upper(rtrim(sc.cst_key, ' ')) = upper(rtrim(sl.cid, ' ')))
""")

UNKNOWN_CATEGORY_PRODUCTS_SQL = _silver_sql("""
SELECT prd_id, prd_key, cat_id FROM sp
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 k WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(sp.cat_id, ' ')))
""")

JOIN_FANOUT_KEYS_SQL = _silver_sql("""
SELECT 'erp_cust_az12' AS source_table, upper(rtrim(cid, ' ')) AS join_key, count(*) AS n FROM sd
  WHERE cid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'erp_loc_a101', upper(rtrim(cid, ' ')), count(*) FROM sl
  WHERE cid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'erp_px_cat_g1v2', upper(rtrim(id, ' ')), count(*) FROM erp_px_cat_g1v2
  WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'crm_prd_info', upper(rtrim(prd_key, ' ')), count(*) FROM sp
  WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
""")

REPEATED_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quntity,
  sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

RETURN_CANDIDATES_SQL = """
WITH lines AS (
  SELECT sls_cust_id, sls_prd_key, sls_sales, CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
    THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
  FROM crm_sales_details)
SELECT r.sls_cust_id, r.sls_prd_key, -CAST(r.sls_sales AS BIGINT) AS amount, r.order_date,
  count(DISTINCT r.line) AS returned_lines, max(s.order_date) AS last_sale_date
FROM (SELECT *, row_number() OVER () AS line FROM lines WHERE sls_sales < 0) r JOIN lines s
  ON s.sls_cust_id = r.sls_cust_id AND s.sls_prd_key = r.sls_prd_key AND s.sls_sales = -r.sls_sales
  AND s.order_date <= r.order_date
GROUP BY ALL
"""

GENDER_CONFLICTS_SQL = _silver_sql("""
SELECT sc.cst_id, sc.cst_key, sc.cst_gndr AS crm_gender, sd.gen AS erp_gender
FROM sc JOIN sd ON upper(rtrim(sc.cst_key, ' ')) = upper(rtrim(sd.cid, ' '))
WHERE sc.cst_gndr IN ('Male', 'Female') AND sd.gen IN ('Male', 'Female') AND sc.cst_gndr <> sd.gen
""")

QUALITY_REPORT_SQL = _silver_sql("""
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'null_key' AS check_name,
  CAST(count(*) FILTER (WHERE cst_id IS NULL) AS BIGINT) AS violations FROM crm_cust_info
UNION ALL SELECT 'bronze', 'crm_cust_info', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (
  SELECT cst_id FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL)
UNION ALL SELECT 'bronze', 'crm_cust_info', 'untrimmed_lastname',
  CAST(count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname, ' ')) AS BIGINT) FROM crm_cust_info
UNION ALL SELECT 'silver', 'crm_cust_info', 'null_key', CAST(count(*) FILTER (WHERE cst_id IS NULL) AS BIGINT) FROM sc
UNION ALL SELECT 'silver', 'crm_cust_info', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (
  SELECT cst_id FROM sc GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL)
UNION ALL SELECT 'silver', 'crm_cust_info', 'untrimmed_lastname',
  CAST(count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname, ' ')) AS BIGINT) FROM sc
UNION ALL SELECT 'bronze', 'crm_prd_info', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (
  SELECT prd_id FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL)
UNION ALL SELECT 'bronze', 'crm_prd_info', 'bad_cost',
  CAST(count(*) FILTER (WHERE prd_cost < 0 OR prd_cost IS NULL) AS BIGINT) FROM crm_prd_info
UNION ALL SELECT 'silver', 'crm_prd_info', 'bad_cost',
  CAST(count(*) FILTER (WHERE prd_cost < 0 OR prd_cost IS NULL) AS BIGINT) FROM sp
UNION ALL SELECT 'silver', 'crm_prd_info', 'start_after_end',
  CAST(count(*) FILTER (WHERE prd_start_dt > prd_end_dt) AS BIGINT) FROM sp
UNION ALL SELECT 'bronze', 'crm_sales_details', 'bad_due_date', CAST(count(*) FILTER (WHERE sls_due_dt <= 0
  OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101) AS BIGINT)
  FROM crm_sales_details
UNION ALL SELECT 'bronze', 'crm_sales_details', 'date_order', CAST(count(*) FILTER (
  WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt) AS BIGINT) FROM crm_sales_details
UNION ALL SELECT 'bronze', 'crm_sales_details', 'sales_inconsistent', CAST(count(*) FILTER (
  WHERE sls_sales IS NULL OR sls_quntity IS NULL OR sls_price IS NULL OR sls_sales <> sls_quntity * sls_price
    OR sls_sales <= 0 OR sls_quntity <= 0 OR sls_price <= 0) AS BIGINT) FROM crm_sales_details
UNION ALL SELECT 'silver', 'crm_sales_details', 'date_order', CAST(count(*) FILTER (
  WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt) AS BIGINT) FROM ss
UNION ALL SELECT 'silver', 'crm_sales_details', 'sales_inconsistent', CAST(count(*) FILTER (
  WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <> sls_quantity * sls_price
    OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0) AS BIGINT) FROM ss
UNION ALL SELECT 'bronze', 'erp_cust_az12', 'birthdate_out_of_range', CAST(count(*) FILTER (
  WHERE bdate < DATE '1924-01-01' OR bdate > TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) FROM erp_cust_az12
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'untrimmed_maintenance',
  CAST(count(*) FILTER (WHERE maintenance <> trim(maintenance, ' ')) AS BIGINT) FROM erp_px_cat_g1v2
""")


def _column_profile_sql() -> str:
    from pyspark.sql import types as T

    from ..schemas import BRONZE
    parts = []
    for table, schema in BRONZE.items():
        for f in schema.fields:
            c = f.name
            if isinstance(f.dataType, T.StringType):
                blank = f"count(*) FILTER (WHERE trim({c}, ' ') = '')"
                padded = f"count(*) FILTER (WHERE trim({c}, ' ') <> '' AND {c} <> trim({c}, ' '))"
            else:
                blank = padded = "NULL"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
                f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
                f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, CAST({blank} AS BIGINT) AS blank_count, "
                f"CAST({padded} AS BIGINT) AS padded_count FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _column_profile_sql()
