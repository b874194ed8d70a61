"""The load pipelines: delivery to bronze, bronze to silver, silver to gold, and
the full refresh that runs them in order and resumes after a stop.

Each step writes through :class:`~starmart.sources.SnapshotStore`, so a
failure names its table and leaves the previous snapshot readable. Steps
record the run that wrote them; a restarted run with the same id skips every
table it already committed and reads its own earlier outputs, so it ends with
the same tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import join_key, remove_dashes, strip_nas_prefix
from ..operators import union_all
from ..schemas import BRONZE_TABLES, GOLD_TABLES, MAX_TEXT_LENGTH
from ..sources import LoadError, SnapshotStore, ensure_checkpoint_dir, publish_views
from ..sources.csv_lines import accepted_rows, parse_lines, read_csv_files, rejected_lines, target_table
from ..sources.snapshots import LAYOUTS
from . import gold, quality, silver

logger = logging.getLogger(__name__)

STAGING = "staging"
PARSED_LINES = "parsed_lines"
REJECTS = "rejected_lines"


def run_id_for(*parts: object) -> str:
    """A stable run id for the given inputs, so that a restart finds its own work."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def _ensure(store: SnapshotStore, layer: str, table: str, run_id: str, build, partition_by=()) -> str:
    """Path of ``layer.table`` written by ``run_id``, writing it now unless already committed."""
    return store.committed_path(layer, table, run_id) or store.write(build(), layer, table, run_id, partition_by)


def _ensure_all(store: SnapshotStore, layer: str, run_id: str, builders: dict) -> dict[str, str]:
    """Writes independent tables of one layer concurrently, as separate Spark jobs.

    Small tables then share the cluster instead of queueing behind each other.
    The first failure is raised, naming its table; tables that completed stay
    committed, so a restart resumes after them."""
    with ThreadPoolExecutor(max_workers=max(1, len(builders))) as pool:
        futures = {t: pool.submit(_ensure, store, layer, t, run_id, b) for t, b in builders.items()}
        return {t: f.result() for t, f in futures.items()}


def _rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def staged_lines(lines: DataFrame, store: SnapshotStore, run_id: str) -> DataFrame:
    """The classified lines of a delivery, written once per run and partitioned by target table."""
    parsed = parse_lines(lines)
    return store.spark.read.schema(parsed.schema).parquet(_ensure(store, STAGING, PARSED_LINES, run_id, lambda: parsed, ("table_name",)))


def write_bronze(lines: DataFrame, store: SnapshotStore, run_id: str, tables: Iterable[str] = BRONZE_TABLES) -> dict[str, str]:
    """Classifies a delivery once, then writes each bronze table from its own
    partition, and the quarantine. Returns the snapshot path of each.

    ``tables`` are the tables to replace; the quarantine always covers all."""
    parsed = staged_lines(lines, store, run_id)
    builders = {t: (lambda t=t: accepted_rows(parsed, t)) for t in tables}
    builders[REJECTS] = lambda: rejected_lines(parsed)
    return _ensure_all(store, "bronze", run_id, builders)


def bronze_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows loaded and rejected per bronze table, read from the written snapshots."""
    rejects = spark.read.parquet(paths[REJECTS]).groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("rows_rejected"))
    loaded = union_all([_rows(spark, paths[t]).select(F.lit(t).alias("table_name"), F.col("rows").alias("rows_loaded"))
                        for t in BRONZE_TABLES])
    return loaded.join(rejects, "table_name", "left").select(
        "table_name", "rows_loaded", F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"))


def load_bronze(lines: DataFrame, store: SnapshotStore, run_id: str) -> DataFrame:
    return bronze_report(lines.sparkSession, write_bronze(lines, store, run_id))


def load_csv_files(spark: SparkSession, root: str, store: SnapshotStore, run_id: str, max_rejected: float = 0.01) -> DataFrame:
    """Loads the CSV files under ``root`` into bronze and reports ``table_name, files, rows_loaded, rows_rejected, status``.

    A table is refused when more than a share ``max_rejected`` of its lines is
    rejected: it keeps its contents, while the others are replaced. The report is
    stored too, and every refused table is logged as an error."""
    lines = read_csv_files(spark, root)
    parsed = staged_lines(lines, store, run_id)
    rejected = F.col("reason").isNotNull()
    counts = parsed.groupBy("table_name").agg(F.count_if(~rejected).alias("accepted"), F.count_if(rejected).alias("rejected"))
    files = lines.groupBy(target_table(F.col("file_name")).alias("table_name")).agg(F.count_distinct("file_name").alias("files"))
    refused = F.col("rejected") > (F.col("accepted") + F.col("rejected")) * max_rejected
    report = spark.createDataFrame([(t,) for t in BRONZE_TABLES], "table_name string") \
        .join(files, "table_name", "left").join(counts, "table_name", "left").na.fill(0) \
        .select("table_name", "files", F.when(refused, 0).otherwise(F.col("accepted")).alias("rows_loaded"),
                F.col("rejected").alias("rows_rejected"), F.when(refused, "refused").otherwise("loaded").alias("status"))
    report = spark.read.parquet(_ensure(store, "reports", "csv_load", run_id, lambda: report))
    found = report.collect()
    for r in found:
        if r.status == "refused":
            logger.error("bronze.%s was not loaded: %d of its lines are malformed", r.table_name, r.rows_rejected)
    write_bronze(lines, store, run_id, [r.table_name for r in found if r.status == "loaded"])
    return report


def write_silver(bronze: dict[str, DataFrame], store: SnapshotStore, run_id: str,
                 as_of: dt.datetime) -> dict[str, str]:
    """Writes the six silver tables; the steps are independent of each other."""
    return _ensure_all(store, "silver", run_id,
                       {t: (lambda t=t: silver.BUILDERS[t](bronze[t], as_of)) for t in BRONZE_TABLES})


def load_silver(bronze: dict[str, DataFrame], store: SnapshotStore, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Refreshes silver and reports rows read from bronze and written to silver per table."""
    spark = next(iter(bronze.values())).sparkSession
    paths = write_silver(bronze, store, run_id, as_of)
    read = union_all([bronze[t].agg(F.count(F.lit(1)).cast("bigint").alias("rows_read"))
                      .select(F.lit(t).alias("table_name"), "rows_read") for t in BRONZE_TABLES])
    written = union_all([_rows(spark, paths[t]).select(F.lit(t).alias("table_name"), F.col("rows").alias("rows_written"))
                         for t in BRONZE_TABLES])
    return read.join(written, "table_name")


def write_gold(silver_tables: Mapping[str, DataFrame], store: SnapshotStore, run_id: str) -> dict[str, str]:
    """Writes both dimensions, then the fact from the written dimensions, and
    commits the three together, so that readers never see keys of two builds."""
    done = {t: store.committed_path("gold", t, run_id) for t in GOLD_TABLES}
    if all(done.values()):
        return done
    spark = store.spark
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(lambda: store.write_files(gold.dim_customers(
            silver_tables["crm_cust_info"], silver_tables["erp_cust_az12"], silver_tables["erp_loc_a101"]), "gold", "dim_customers", run_id))
        products = pool.submit(lambda: store.write_files(gold.dim_products(
            silver_tables["crm_prd_info"], silver_tables["erp_px_cat_g1v2"]), "gold", "dim_products", run_id))
        written = [customers.result(), products.result()]
    written.append(store.write_files(gold.fact_sales(
        silver_tables["crm_sales_details"], spark.read.parquet(written[1].path), spark.read.parquet(written[0].path)),
        "gold", "fact_sales", run_id))
    store.commit(run_id, *written)
    return {w.table: w.path for w in written}


def publish_gold(spark: SparkSession, paths: dict[str, str]) -> None:
    """Publishes the written star under its table names for SQL in this session."""
    publish_views({t: spark.read.parquet(paths[t]) for t in GOLD_TABLES})


def gold_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return union_all([_rows(spark, paths[t]).select(F.lit(t).alias("table_name"), "rows") for t in GOLD_TABLES])


def build_gold(silver_tables: Mapping[str, DataFrame], store: SnapshotStore, run_id: str) -> DataFrame:
    """Builds and publishes the star; reports the rows of each gold table."""
    spark = store.spark
    paths = write_gold(silver_tables, store, run_id)
    publish_gold(spark, paths)
    return gold_report(spark, paths)


def warehouse_refresh(lines: DataFrame, store: SnapshotStore, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Delivery to bronze, silver, gold and the quality report, in that order.

    Stops at the first failing table (raising :class:`~starmart.sources.LoadError`
    with its name). Rerunning with the same ``run_id`` resumes after the last
    committed table. Returns the rows of each written table (15 rows).
    """
    spark = lines.sparkSession
    bronze_paths = write_bronze(lines, store, run_id)
    bronze = {t: spark.read.parquet(bronze_paths[t]) for t in BRONZE_TABLES}
    silver_paths = write_silver(bronze, store, run_id, as_of)
    silver_tables = {t: spark.read.parquet(silver_paths[t]) for t in BRONZE_TABLES}
    gold_paths = write_gold(silver_tables, store, run_id)
    publish_gold(spark, gold_paths)
    _ensure(store, "reports", "quality_report", run_id,
            lambda: quality.quality_report(bronze, silver_tables, as_of))
    return union_all(
        [_rows(spark, bronze_paths[t]).select(F.lit("bronze").alias("layer"), F.lit(t).alias("table_name"), "rows")
         for t in BRONZE_TABLES]
        + [_rows(spark, silver_paths[t]).select(F.lit("silver").alias("layer"), F.lit(t).alias("table_name"), "rows")
           for t in BRONZE_TABLES]
        + [_rows(spark, gold_paths[t]).select(F.lit("gold").alias("layer"), F.lit(t).alias("table_name"), "rows")
           for t in GOLD_TABLES])


def layout_check(store: SnapshotStore, paths: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per declared column of the written tables, with the number of texts longer than the warehouse allows.

    Fails, naming the table, when a table's files have other columns or types
    than declared. ``paths`` holds the tables' folders by layer and name."""
    spark, reports = store.spark, []
    for layer, tables in paths.items():
        for table, path in tables.items():
            written = spark.read.parquet(path)
            declared = spark.createDataFrame([], LAYOUTS[layer][table]).dtypes
            if written.dtypes != declared:
                raise LoadError(layer, table, ValueError(f"its columns are {written.dtypes}, declared are {declared}"))
            columns = [F.struct(F.lit(n).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
                                F.lit(True).alias("matches"), F.when(F.lit(kind == "string"), F.col(f"_{n}")).alias("too_long"))
                       for n, (name, kind) in enumerate(declared, start=1)]
            counts = written.agg(*[F.count_if(F.length(name) > MAX_TEXT_LENGTH if kind == "string" else F.lit(False)).alias(f"_{n}")
                                   for n, (name, kind) in enumerate(declared, start=1)])
            reports.append(counts.select(F.explode(F.array(*columns)).alias("c"))
                           .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "c.*"))
    return union_all(reports)


# Key by which a delivered row replaces the stored rows of a table, as cleaned in
# silver; the other tables only grow.
REPLACE_KEYS = {
    "crm_prd_info": lambda: F.col("prd_id"),
    "erp_cust_az12": lambda: join_key(strip_nas_prefix("cid")),
    "erp_loc_a101": lambda: join_key(remove_dashes("cid")),
    "erp_px_cat_g1v2": lambda: join_key("id"),
}


def merged_rows(table: str, stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The bronze table after a delivery."""
    if table in REPLACE_KEYS:
        key = REPLACE_KEYS[table]()
        keys = delivered.select(key.alias("_key")).distinct()
        stored = stored.withColumn("_key", key).join(keys, "_key", "left_anti").drop("_key")
    return stored.unionByName(delivered)


def apply_deliveries(bronze: Mapping[str, DataFrame], deliveries: Sequence[DataFrame], store: SnapshotStore, run_id: str,
                     as_of: dt.datetime) -> DataFrame:
    """Merges deliveries into the bronze tables one after another, each into the
    stored result of the one before, and rebuilds silver and gold after each.

    Rerunning with the same ``run_id`` resumes after the last committed table.
    Returns ``delivery, layer, table_name, rows``."""
    spark, reports = store.spark, []
    for n, lines in enumerate(deliveries, start=1):
        run = f"{run_id}-{n}"
        parsed = staged_lines(lines, store, run)
        builders = {t: (lambda t=t: merged_rows(t, bronze[t], accepted_rows(parsed, t))) for t in BRONZE_TABLES}
        paths = {"bronze": _ensure_all(store, "bronze", run, builders | {REJECTS: lambda: rejected_lines(parsed)})}
        bronze = {t: spark.read.parquet(paths["bronze"][t]) for t in BRONZE_TABLES}
        paths["silver"] = write_silver(bronze, store, run, as_of)
        paths["gold"] = write_gold({t: spark.read.parquet(p) for t, p in paths["silver"].items()}, store, run)
        reports += [_rows(spark, path).select(F.lit(n).alias("delivery"), F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "rows")
                    for layer, tables in paths.items() for t, path in tables.items() if t != REJECTS]
    return union_all(reports)


def _differences(before: DataFrame, after: DataFrame, ignored: set[str]) -> DataFrame:
    """Rows of two states of a table, and how many are left over in either once equal rows are paired.

    Rows are paired by a digest of 128 bits, so that whole rows needn't be shuffled.
    Hashes skip NULLs, so the digest also covers which columns are NULL."""
    compared = [c for c in before.columns if c not in ignored]
    values = [*compared, *[F.isnull(c) for c in compared]]
    digest, columns = [F.xxhash64(*values).alias("_first"), F.xxhash64(F.lit(1), *values).alias("_second")], ["_first", "_second"]
    sides = before.select(*digest, F.lit(1).alias("_old"), F.lit(0).alias("_new")) \
        .unionByName(after.select(*digest, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    old, new = F.col("_old"), F.col("_new")
    paired = sides.groupBy(*columns).agg(F.sum(old).alias("_old"), F.sum(new).alias("_new"))
    counts = {"rows_before": old, "rows_after": new, "rows_removed": F.greatest(old - new, F.lit(0)), "rows_restored": F.greatest(new - old, F.lit(0))}
    return paired.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in counts.items()])


def withdraw_delivery(bronze: Mapping[str, DataFrame], remaining: Sequence[DataFrame], store: SnapshotStore, applied_run: str, run_id: str,
                      as_of: dt.datetime) -> DataFrame:
    """Rebuilds all layers from the given tables and the ``remaining`` deliveries, without a faulty one.

    ``applied_run`` is the run that wrote the tables with all deliveries. Its
    snapshots stay, so the report can tell how many rows went and how many came back;
    gold rows are only counted, since their keys shift. Rerunning with the same
    ``run_id`` resumes after the last committed table and then changes nothing."""
    apply_deliveries(bronze, remaining, store, run_id, as_of)
    run, spark, reports = f"{run_id}-{len(remaining)}", store.spark, []
    publish_gold(spark, {t: store.committed_path("gold", t, run) for t in GOLD_TABLES})
    for layer, tables in (("bronze", BRONZE_TABLES), ("silver", BRONZE_TABLES), ("gold", GOLD_TABLES)):
        for table in tables:
            before, after = [store.open(layer, table, store.committed_path(layer, table, r)) for r in (applied_run, run)]
            if layer == "gold":
                counts = [df.agg(F.count(F.lit(1)).alias(name)) for df, name in ((before, "rows_before"), (after, "rows_after"))]
                found = counts[0].join(counts[1]).select("*", *[F.lit(None).cast("bigint").alias(c) for c in ("rows_removed", "rows_restored")])
            else:
                # A version's end follows from the versions around it.
                found = _differences(before, after, {"dwh_create_date", *(["prd_end_dt"] if layer == "silver" else [])})
            reports.append(found.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*"))
    return union_all(reports)


# Reference SQL (DuckDB) for the row-count reports, as used by the tests.
def _counts_sql() -> tuple[str, str]:
    from .gold import star_sql
    from .silver import silver_sql
    pairs = {"crm_cust_info": "sc", "crm_prd_info": "sp", "crm_sales_details": "ss", "erp_cust_az12": "sd",
             "erp_loc_a101": "sl", "erp_px_cat_g1v2": "sk"}
    load_silver_sql = silver_sql("\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
        f"(SELECT count(*) FROM {cte}) AS rows_written" for t, cte in pairs.items()))
    build_gold_sql = star_sql("\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows" for t in GOLD_TABLES))
    return load_silver_sql, build_gold_sql


LOAD_SILVER_SQL, BUILD_GOLD_SQL = _counts_sql()


def _refresh_sql() -> str:
    from .gold import star_sql
    from .ingest import accepted_sql, classified_cte
    bronze = ", ".join(f"{t} AS ({accepted_sql(t)})" for t in BRONZE_TABLES)
    silver_ctes = {"crm_cust_info": "sc", "crm_prd_info": "sp", "crm_sales_details": "ss", "erp_cust_az12": "sd",
                   "erp_loc_a101": "sl", "erp_px_cat_g1v2": "sk"}
    select = "\nUNION ALL ".join(
        [f"SELECT 'bronze' AS layer, '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows" for t in BRONZE_TABLES]
        + [f"SELECT 'silver', '{t}', (SELECT count(*) FROM {c})" for t, c in silver_ctes.items()]
        + [f"SELECT 'gold', '{t}', (SELECT count(*) FROM {t})" for t in GOLD_TABLES])
    return f"WITH {classified_cte()}, {bronze}, " + star_sql(select).removeprefix("WITH ")


WAREHOUSE_REFRESH_SQL = _refresh_sql()
