"""The change feed: which records each delivery adds or changes.

A record is the rows of a cleaned table that share a key, such as an order with
its lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import join_key
from ..operators import union_all
from ..schemas import BRONZE_TABLES
from ..sources.csv_lines import accepted_rows
from . import silver

RECORD_KEYS = {
    "crm_cust_info": "cst_id",
    "crm_prd_info": "prd_id",
    "crm_sales_details": "sls_ord_num",
    "erp_cust_az12": "cid",
    "erp_loc_a101": "cid",
    "erp_px_cat_g1v2": "id",
}
# These follow from the run and from other records.
DERIVED = ("dwh_create_date", "prd_end_dt")


def changed_records(sources: Sequence[DataFrame], key: str) -> DataFrame:
    """``delivery, record_key, change`` for the records that a source after the first adds or changes.

    A record is compared with the one of the same key in the latest earlier
    source that has it, as a collection of rows. Equal rows are counted per
    source, so the rows of one key are never brought together. Text keys are
    equal in any case and with trailing spaces; rows without a key are ignored."""
    values = [c for c in sources[0].columns if c != key and c not in DERIVED]
    is_text = dict(sources[0].dtypes)[key] == "string"
    record_key = join_key(key) if is_text else F.col(key).cast("string")
    rows = union_all([s.select(record_key.alias("record_key"), *values, F.lit(n).alias("_source")) for n, s in enumerate(sources)])
    places = range(len(sources))
    copies = rows.where(F.col("record_key").isNotNull()).groupBy("record_key", *values) \
        .agg(*[F.count_if(F.col("_source") == n).alias(f"_{n}") for n in places])
    records = copies.groupBy("record_key").agg(
        *[F.sum(f"_{n}").alias(f"_{n}") for n in places],
        *[F.bool_or(F.col(f"_{m}") != F.col(f"_{n}")).alias(f"_{m}_{n}") for n in places for m in range(n)])

    def change(n: int) -> Column:
        differs = F.coalesce(*[F.when(F.col(f"_{m}") > 0, F.col(f"_{m}_{n}")) for m in reversed(range(n))])
        return F.when(F.col(f"_{n}") > 0, F.when(differs.isNull(), "added").when(differs, "changed"))

    found = F.array(*[F.struct(F.lit(n).alias("delivery"), change(n).alias("change")) for n in places[1:]])
    return records.select("record_key", F.explode(found).alias("found")).where(F.col("found.change").isNotNull()) \
        .select("found.delivery", "record_key", "found.change")


def delivery_changes(bronze: Mapping[str, DataFrame], deliveries: Sequence[DataFrame], as_of: dt.datetime) -> DataFrame:
    """``delivery, table_name, record_key, change`` over all tables.

    ``deliveries`` hold classified lines; each is cleaned on its own, like the
    stored tables that come before the first."""
    feeds = []
    for table in BRONZE_TABLES:
        sources = [bronze[table], *[accepted_rows(parsed, table) for parsed in deliveries]]
        changed = changed_records([silver.BUILDERS[table](rows, as_of) for rows in sources], RECORD_KEYS[table])
        feeds.append(changed.select("delivery", F.lit(table).alias("table_name"), "record_key", "change"))
    return union_all(feeds)


# Reference SQL (DuckDB) over the tables and both deliveries, as used by the tests.
def _changes_sql() -> str:
    from .ingest import accepted_sql, classified_cte
    ctes = [classified_cte(), classified_cte().replace("classified AS", "classified_next AS").replace("FROM extract_lines", "FROM next_extract_lines")]
    cleaning = {"crm_cust_info": silver.SILVER_CUSTOMERS_SQL, "crm_prd_info": silver.SILVER_PRODUCTS_SQL,
                "crm_sales_details": silver.SILVER_SALES_SQL, "erp_cust_az12": silver.SILVER_DEMOGRAPHICS_SQL,
                "erp_loc_a101": silver.SILVER_LOCATIONS_SQL, "erp_px_cat_g1v2": silver.SILVER_CATEGORIES_SQL}
    selects = []
    for table, sql in cleaning.items():
        ctes += [f"{table}_1 AS ({accepted_sql(table)})",
                 f"{table}_2 AS ({accepted_sql(table).replace('FROM classified', 'FROM classified_next')})"]
        key = RECORD_KEYS[table]
        for n, source in enumerate((table, f"{table}_1", f"{table}_2")):
            cleaned = sql.replace(f"FROM {table}", f"FROM {source}")
            row = f"SELECT * EXCLUDE ({', '.join([key, *[c for c in DERIVED if c in sql]])}) FROM (SELECT c.*)"
            ctes.append(f"{table}_r{n} AS (SELECT upper(rtrim(CAST({key} AS VARCHAR), ' ')) AS k, list_sort(list(CAST(v AS VARCHAR))) AS r "
                        f"FROM (SELECT {key}, (SELECT to_json(x) FROM ({row}) x) AS v FROM ({cleaned}) c) WHERE {key} IS NOT NULL GROUP BY 1)")
        for n, earlier in ((1, "a.r"), (2, "coalesce(b.r, a.r)")):
            joined = f"{table}_r{n} d LEFT JOIN {table}_r0 a USING (k)" + (f" LEFT JOIN {table}_r1 b USING (k)" if n == 2 else "")
            selects.append(f"SELECT {n} AS delivery, '{table}' AS table_name, d.k AS record_key, "
                           f"CASE WHEN {earlier} IS NULL THEN 'added' ELSE 'changed' END AS change "
                           f"FROM {joined} WHERE {earlier} IS DISTINCT FROM d.r")
    return f"WITH {', '.join(ctes)}\n" + "\nUNION ALL ".join(selects)


DELIVERY_CHANGES_SQL = _changes_sql()
