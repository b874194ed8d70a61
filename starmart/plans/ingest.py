"""Bronze ingestion of a delivery: accepted rows per table and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BRONZE, BRONZE_TABLES, MAX_TEXT_LENGTH, SOURCE_FOLDERS
from ..sources.csv_lines import accepted_rows, parse_lines, rejected_lines


def bronze_from_lines(lines: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """(typed rows per bronze table, rejected lines) of a delivery."""
    parsed = parse_lines(lines)
    return {t: accepted_rows(parsed, t) for t in BRONZE}, rejected_lines(parsed)


def csv_rejects(lines: DataFrame) -> DataFrame:
    return rejected_lines(parse_lines(lines))


def rejects_by_reason(lines: DataFrame) -> DataFrame:
    """Rejected lines per target table and reason, with first and last arrival."""
    rejected = parse_lines(lines).where(F.col("reason").isNotNull())
    return rejected.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_distinct("file_name").alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def load_counts(lines: DataFrame) -> DataFrame:
    """Rows loaded and rejected per bronze table, all six listed, without writing anything."""
    parsed = parse_lines(lines)
    counts = parsed.groupBy("table_name").agg(
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"))
    tables = lines.sparkSession.createDataFrame([(t,) for t in BRONZE], "table_name string")
    return tables.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"))


# Reference SQL (DuckDB) over ``extract_lines``, generated from the bronze
# schemas, as used by the tests.
def _field_checks(schema: T.StructType) -> tuple[str, str]:
    bad, long = [], []
    for i, f in enumerate(schema.fields, start=1):
        v = f"f[{i}]"
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            sql_type = "INTEGER" if isinstance(f.dataType, T.IntegerType) else "BIGINT"
            bad.append(f"({v} <> '' AND NOT coalesce(regexp_full_match(trim({v}, ' '), '[+-]?[0-9]+') "
                       f"AND TRY_CAST(trim({v}, ' ') AS {sql_type}) IS NOT NULL, false))")
        elif isinstance(f.dataType, T.DateType):
            bad.append(f"({v} <> '' AND NOT coalesce(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                       f"AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL, false))")
        elif isinstance(f.dataType, T.TimestampNTZType):
            bad.append(f"({v} <> '' AND NOT coalesce(regexp_full_match({v}, "
                       f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{{1,6}})?') "
                       f"AND try_strptime(substr({v}, 1, 10), '%Y-%m-%d') IS NOT NULL, false))")
        else:
            long.append(f"length({v}) > {MAX_TEXT_LENGTH}")
    return " OR ".join(bad) or "false", " OR ".join(long) or "false"


def _classified_sql() -> str:
    tables = " ".join(f"WHEN '{folder}' THEN '{table}'" for folder, table in SOURCE_FOLDERS.items())
    reasons = []
    for table, schema in BRONZE.items():
        bad, long = _field_checks(schema)
        reasons.append(f"WHEN table_name = '{table}' THEN CASE WHEN len(f) <> {len(schema.fields)} THEN 'field_count' "
                       f"WHEN {bad} THEN 'bad_value' WHEN {long} THEN 'too_long' END")
    return f"""
classified AS (
  SELECT file_name, line_no, received_at, table_name, f, CASE {' '.join(reasons)} END AS reason FROM (
    SELECT file_name, line_no, received_at, CASE split_part(file_name, '/', 2) {tables} END AS table_name,
      string_split(regexp_replace(line, '\\r$', ''), ',') AS f
    FROM extract_lines WHERE line_no <> 1) l
  WHERE table_name IS NOT NULL)"""


CSV_REJECTS_SQL = f"""WITH {_classified_sql()}
SELECT file_name, line_no, table_name, reason FROM classified WHERE reason IS NOT NULL
"""

REJECTS_BY_REASON_SQL = f"""WITH {_classified_sql()}
SELECT table_name, reason, count(*) AS rejected, count(DISTINCT file_name) AS files,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2
"""

LOAD_BRONZE_SQL = f"""WITH {_classified_sql()}
SELECT t.table_name, CAST(count(c.table_name) FILTER (WHERE c.reason IS NULL) AS BIGINT) AS rows_loaded,
  CAST(count(c.table_name) FILTER (WHERE c.reason IS NOT NULL) AS BIGINT) AS rows_rejected
FROM (VALUES {', '.join(f"('{t}')" for t in BRONZE)}) t(table_name)
LEFT JOIN classified c ON c.table_name = t.table_name GROUP BY 1
"""


def accepted_sql(table: str, *keep: str) -> str:
    """DuckDB select of the typed rows of ``table`` accepted from the ``classified`` CTE."""
    cols = list(keep)
    for i, f in enumerate(BRONZE[table].fields, start=1):
        v = f"nullif(f[{i}], '')"
        if isinstance(f.dataType, T.IntegerType):
            cols.append(f"TRY_CAST(trim({v}, ' ') AS INTEGER) AS {f.name}")
        elif isinstance(f.dataType, T.LongType):
            cols.append(f"TRY_CAST(trim({v}, ' ') AS BIGINT) AS {f.name}")
        elif isinstance(f.dataType, T.DateType):
            cols.append(f"CAST({v} AS DATE) AS {f.name}")
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(f"CAST({v} AS TIMESTAMP) AS {f.name}")
        else:
            cols.append(f"{v} AS {f.name}")
    return f"SELECT {', '.join(cols)} FROM classified WHERE table_name = '{table}' AND reason IS NULL"


def classified_cte() -> str:
    return _classified_sql()


LOAD_DELIVERED_FILES_SQL = f"""WITH {classified_cte()},
counts AS (SELECT table_name, count(*) FILTER (WHERE reason IS NULL) AS good, count(*) FILTER (WHERE reason IS NOT NULL) AS bad,
  count(DISTINCT file_name) AS files FROM classified GROUP BY 1)
SELECT t.table_name, coalesce(files, 0) AS files, CASE WHEN bad * 100 > good + bad THEN 0 ELSE coalesce(good, 0) END AS rows_loaded,
  coalesce(bad, 0) AS rows_rejected, CASE WHEN bad * 100 > good + bad THEN 'refused' ELSE 'loaded' END AS status
FROM (VALUES {', '.join(f"('{t}')" for t in BRONZE_TABLES)}) t(table_name) LEFT JOIN counts USING (table_name)
"""
