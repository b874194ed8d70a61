"""Lineage of delivered lines: what became of each, and how many rows of the star it made."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import category_id, customer_id_from_text, join_key, product_number
from ..operators import first_per_key, left_lookup, union_all, validity_end
from ..schemas import BRONZE_TABLES
from ..sources import ensure_checkpoint_dir
from ..sources.csv_lines import accepted_rows
from . import silver
from .pipeline import REPLACE_KEYS, merged_rows

# Where a bronze row comes from: delivery 0 stands for the tables stored before the first.
ORIGIN = ["delivery", "file_name", "line_no"]


def _traced_rows(table: str, stored: DataFrame, deliveries: Sequence[DataFrame]) -> DataFrame:
    """The bronze table after all deliveries, each row with its origin."""
    rows = stored.select("*", F.lit(0).alias("delivery"), F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))
    for n, parsed in enumerate(deliveries, start=1):
        delivered = accepted_rows(parsed, table, "file_name", "line_no").withColumn("delivery", F.lit(n))
        rows = merged_rows(table, rows, delivered.select(rows.columns))
    return rows


def _key_counts(**keys: DataFrame) -> DataFrame:
    """How many rows of each one-column table hold a key: ``_key`` and a column per table, NULL for none."""
    sides = [df.toDF("_key").withColumn("_side", F.lit(name)) for name, df in keys.items()]
    counts = [F.sum(F.when(F.col("_side") == name, 1)).alias(name) for name in keys]
    return union_all(sides).where(F.col("_key").isNotNull()).groupBy("_key").agg(*counts).checkpoint()


def _made(*factors: Column) -> Column:
    """Rows that joins make of one row, from the matches on each side."""
    made = F.lit(1).cast("bigint")
    for f in factors:
        made = made * f
    return made.alias("gold_rows")


def _or_one(matches: str) -> Column:
    """A left join keeps a row without matches."""
    return F.coalesce(matches, F.lit(1))


def _or_none(matches: str) -> Column:
    return F.coalesce(matches, F.lit(0))


def line_lineage(bronze: Mapping[str, DataFrame], deliveries: Sequence[DataFrame]) -> DataFrame:
    """``delivery, file_name, line_no, table_name, fate, gold_rows`` for every line of the classified ``deliveries``.

    The fates are ``rejected``; ``replaced`` by a later delivery; ``dropped``, for customer
    records that cleaning doesn't keep; ``unused``, for cleaned rows in no gold row; and
    ``gold``. Rows of the star are counted from the matches per key, so no join multiplies
    rows. Of customer records or product versions that the cleaning rules leave tied, the
    first by origin is the customer and the last is the current version."""
    ensure_checkpoint_dir(next(iter(bronze.values())).sparkSession)
    traced = {t: _traced_rows(t, bronze[t], deliveries) for t in BRONZE_TABLES}

    customers = first_per_key(traced["crm_cust_info"].where(F.col("cst_id").isNotNull()), "cst_id", silver.CUSTOMER_KEEP_ORDER)
    customers = customers.select(*ORIGIN, "cst_id", join_key("cst_key").alias("_number")).checkpoint()
    records = {t: traced[t].select(*ORIGIN, REPLACE_KEYS[t]().alias("_number")) for t in ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")}
    numbers = _key_counts(customers=customers.select("_number"), demographics=records["erp_cust_az12"].select("_number"),
                          locations=records["erp_loc_a101"].select("_number"))

    same_product, order = silver.product_version_order()
    end = validity_end(F.col("prd_start_dt"), same_product, [*order, *[F.col(c).asc_nulls_first() for c in ORIGIN]])
    versions = traced["crm_prd_info"].select(*ORIGIN, join_key(category_id("prd_key")).alias("_category"),
                                             join_key(product_number("prd_key")).alias("_product"), end.isNull().alias("_current")).checkpoint()
    categories = _key_counts(products=versions.where("_current").select("_category"), categories=records["erp_px_cat_g1v2"].select("_number"))

    customers = left_lookup(customers, numbers, F.col("_number"), "_key").withColumn("gold_rows", _made(_or_one("demographics"), _or_one("locations")))
    versions = left_lookup(versions, categories, F.col("_category"), "_key") \
        .withColumn("gold_rows", F.when(F.col("_current"), _made(_or_one("categories"))).otherwise(0))
    per_customer = customers.select(F.col("cst_id").alias("_key"), F.col("gold_rows").alias("_customers"))
    per_product = versions.where("_current").groupBy(F.col("_product").alias("_key")).agg(F.sum("gold_rows").alias("_products"))

    # Stored order lines never change, so only delivered ones are looked at.
    sales = traced["crm_sales_details"].where("delivery > 0").select(*ORIGIN, "sls_prd_key", "sls_cust_id")
    sales = left_lookup(sales, per_product, join_key("sls_prd_key"), "_key")
    sales = left_lookup(sales, per_customer, customer_id_from_text("sls_cust_id"), "_key")
    found = {
        "crm_cust_info": customers.select(*ORIGIN, "gold_rows"),
        "crm_prd_info": versions.select(*ORIGIN, "gold_rows"),
        "crm_sales_details": sales.select(*ORIGIN, _made(_or_one("_products"), _or_one("_customers"))),
        "erp_cust_az12": left_lookup(records["erp_cust_az12"], numbers, F.col("_number"), "_key")
        .select(*ORIGIN, _made(_or_none("customers"), _or_one("locations"))),
        "erp_loc_a101": left_lookup(records["erp_loc_a101"], numbers, F.col("_number"), "_key")
        .select(*ORIGIN, _made(_or_none("customers"), _or_one("demographics"))),
        "erp_px_cat_g1v2": left_lookup(records["erp_px_cat_g1v2"], categories, F.col("_number"), "_key").select(*ORIGIN, _made(_or_none("products"))),
    }
    lines = union_all([parsed.select(F.lit(n).alias("delivery"), "file_name", "line_no", "table_name", "reason")
                       for n, parsed in enumerate(deliveries, start=1)])
    kept = union_all(list(found.values())).where("delivery > 0")
    gone = F.when(F.col("table_name") == "crm_cust_info", "dropped").otherwise("replaced")
    fate = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("gold_rows").isNull(), gone) \
        .when(F.col("gold_rows") == 0, "unused").otherwise("gold")
    return lines.join(kept, ORIGIN, "left").select(*ORIGIN, "table_name", fate.alias("fate"), _or_none("gold_rows").cast("bigint").alias("gold_rows"))


# Reference SQL (DuckDB) over the tables and both deliveries, as used by the tests. It
# joins the star with every row's origin ``o`` and counts the rows that each origin is in.
def _lineage_sql() -> str:
    from .ingest import accepted_sql, classified_cte
    ctes = [classified_cte(), classified_cte().replace("classified AS", "classified_next AS").replace("FROM extract_lines", "FROM next_extract_lines")]
    replaced_by = {
        "crm_prd_info": "prd_id", "erp_px_cat_g1v2": "upper(rtrim(id, ' '))", "erp_loc_a101": "upper(rtrim(replace(cid, '-', ''), ' '))",
        "erp_cust_az12": "upper(rtrim(CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END, ' '))"}
    for table in BRONZE_TABLES:
        origin = "{{'d': {}, 'f': {}, 'l': {}}} AS o"
        rows, key = f"SELECT {origin.format(0, 'CAST(NULL AS VARCHAR)', 'CAST(NULL AS BIGINT)')}, * FROM {table}", replaced_by.get(table)
        for n, source in ((1, "classified"), (2, "classified_next")):
            accepted = accepted_sql(table, origin.format(n, "file_name", "line_no")).replace("FROM classified", f"FROM {source}")
            ctes += [f"{table}_d{n} AS ({accepted})"]
            stays = f" WHERE NOT EXISTS (SELECT 1 FROM (SELECT {key} AS k FROM {table}_d{n}) n WHERE n.k = {key})" if key else ""
            rows = f"SELECT * FROM ({rows}) s{stays} UNION ALL SELECT * FROM {table}_d{n}"
        ctes.append(f"{table}_m AS ({rows})")
    star = f"""
c AS (SELECT o, cst_id, upper(rtrim(cst_key, ' ')) AS k FROM crm_cust_info_m WHERE cst_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY {', '.join(f'{x} NULLS FIRST' for x in (*silver.CUSTOMER_KEEP_ORDER, 'o.d', 'o.f', 'o.l'))}) = 1),
dc AS (SELECT c.o AS co, d.o AS deo, l.o AS lo, cst_id FROM c
  LEFT JOIN (SELECT o, {replaced_by['erp_cust_az12']} AS k FROM erp_cust_az12_m) d ON d.k = c.k
  LEFT JOIN (SELECT o, {replaced_by['erp_loc_a101']} AS k FROM erp_loc_a101_m) l ON l.k = c.k),
p AS (SELECT o, prd_key, lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
  ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, o.d, o.f NULLS FIRST, o.l NULLS FIRST) AS later FROM crm_prd_info_m),
dp AS (SELECT p.o AS po, k.o AS ko, upper(rtrim(substr(prd_key, 7), ' ')) AS number FROM p
  LEFT JOIN erp_px_cat_g1v2_m k ON upper(rtrim(k.id, ' ')) = upper(rtrim(replace(substr(prd_key, 1, 5), '-', '_'), ' ')) WHERE later IS NULL),
f AS (SELECT s.o AS so FROM crm_sales_details_m s LEFT JOIN dp ON dp.number = upper(rtrim(sls_prd_key, ' '))
  LEFT JOIN dc ON dc.cst_id = CASE WHEN regexp_full_match(trim(sls_cust_id, ' '), '[0-9]+') THEN TRY_CAST(trim(sls_cust_id, ' ') AS BIGINT) END),
made AS (SELECT t, o, count(*) AS n FROM (SELECT 'crm_cust_info' AS t, co AS o FROM dc UNION ALL SELECT 'erp_cust_az12', deo FROM dc
  UNION ALL SELECT 'erp_loc_a101', lo FROM dc UNION ALL SELECT 'crm_prd_info', po FROM dp UNION ALL SELECT 'erp_px_cat_g1v2', ko FROM dp
  UNION ALL SELECT 'crm_sales_details', so FROM f) WHERE o.d > 0 GROUP BY ALL),
present AS ({' UNION ALL '.join(f"SELECT '{t}' AS t, o FROM {t}_m WHERE o.d > 0" for t in BRONZE_TABLES)}),
lines AS (SELECT 1 AS delivery, * FROM classified UNION ALL SELECT 2, * FROM classified_next)
SELECT delivery, file_name, line_no, table_name, CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN present.o IS NULL THEN 'replaced'
  WHEN n > 0 THEN 'gold' WHEN table_name = 'crm_cust_info' THEN 'dropped' ELSE 'unused' END AS fate, coalesce(n, 0) AS gold_rows
FROM lines LEFT JOIN present ON present.t = table_name AND (present.o.d, present.o.f, present.o.l) = (delivery, file_name, line_no)
LEFT JOIN made ON made.t = table_name AND (made.o.d, made.o.f, made.o.l) = (delivery, file_name, line_no)"""
    return f"WITH {', '.join(ctes)}, {star}"


LINE_LINEAGE_SQL = _lineage_sql()
