"""Parsing of delivered CSV lines into typed bronze rows, with quarantine.

A delivery is a table of text lines tagged with their file and line number.
Each line belongs to the bronze table named by its file's folder; line 1 of a
file is its header. Fields are split at every comma with no quoting (quote
characters are data), an empty field is NULL, and values are bound to the
table's columns by position. A line is rejected, with the first reason that
applies, when:

* ``field_count``: its number of fields differs from the table's columns;
* ``bad_value``: a non-empty integer field is not a whole number in range
  (surrounding spaces allowed), a date is not a real ``yyyy-MM-dd`` date or a
  datetime is not ``yyyy-MM-dd HH:mm:ss`` with up to six digits of a fraction;
* ``too_long``: a text field exceeds the warehouse's text length.

Routing (target table, header removal, field split) is one cheap projection
over the delivery; validation and typing are column expressions per table, so
each table's checks compile to compact generated code. The same rules apply to
CSV files read from storage (:func:`read_csv_files`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BRONZE, MAX_TEXT_LENGTH, SOURCE_FOLDERS
from .session import ensure_checkpoint_dir

REASONS = ("field_count", "bad_value", "too_long")

# What a non-empty field of a type looks like. Seconds may carry a fraction:
# deliveries write ``2014-08-26 00:00:00.000000``.
_NUMBER = " *[+-]?[0-9]+ *"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMATS = {
    T.IntegerType: _NUMBER,
    T.LongType: _NUMBER,
    T.DateType: _DATE,
    T.TimestampNTZType: _DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
}


def source_folder(file_name: Column) -> Column:
    """The folder after ``source_crm/`` or ``source_erp/`` in a delivered file's path."""
    return F.element_at(F.split(file_name, "/"), 2)


def target_table(file_name: Column) -> Column:
    """Bronze table a delivered file feeds, NULL for an unknown folder."""
    tables = F.create_map(*[F.lit(x) for pair in SOURCE_FOLDERS.items() for x in pair])
    return F.try_element_at(tables, source_folder(file_name))


def split_fields(line: Column) -> Column:
    """One trailing carriage return removed, then split at every comma."""
    return F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1)


def _field(fields: Column, i: int) -> Column:
    raw = F.try_element_at(fields, F.lit(i + 1))
    return F.when(raw != "", raw)


def line_pattern(schema: T.StructType, text: str) -> str:
    """Pattern of a line whose fields have the format of their column or are empty, before an
    optional carriage return; ``text`` is the pattern of a text field."""
    fields = [f"(?:{_FORMATS[type(f.dataType)]})?" if type(f.dataType) in _FORMATS else text for f in schema.fields]
    return rf"\A{','.join(fields)}\r?\z"


def _impossible(value: Column, data_type: T.DataType) -> Column:
    """True when a well-formed field is a number out of range or no real date."""
    whole_number = isinstance(data_type, (T.IntegerType, T.LongType))
    return (value != "") & value.try_cast(data_type if whole_number else "date").isNull()


def reject_reason(line: Column, fields: Column, schema: T.StructType) -> Column:
    """First failing rule for a line of ``schema``'s table, given whole and split, NULL when it loads.

    One pattern checks the format of all fields. This keeps the generated code
    small enough for the JIT compiler, which a check per field does not."""
    bad_value = ~line.rlike(line_pattern(schema, "[^,]*"))
    for i, f in enumerate(schema.fields):
        if type(f.dataType) in _FORMATS:
            bad_value = bad_value | _impossible(F.get(fields, F.lit(i)), f.dataType)
    return (F.when(F.size(fields) != len(schema.fields), F.lit("field_count"))
            .when(bad_value, F.lit("bad_value"))
            .when(~line.rlike(line_pattern(schema, f"[^,]{{0,{MAX_TEXT_LENGTH}}}")), F.lit("too_long")))


def _typed(value: Column, data_type: T.DataType) -> Column:
    """An accepted field as its column's type."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.trim(value).try_cast(data_type)
    if isinstance(data_type, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    if isinstance(data_type, T.TimestampNTZType):
        return value.try_cast("timestamp_ntz")
    return value


def typed_columns(fields: Column, schema: T.StructType) -> list[Column]:
    """The table's columns parsed from an accepted split line."""
    return [_typed(_field(fields, i), f.dataType).cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line of a delivery classified in one pass: ``table_name,
    file_name, line_no, received_at, fields, reason``.

    Line 1 of every file is its header and is dropped, whatever it says; so are
    lines of unknown folders."""
    routed = lines.where(F.col("line_no") != 1).select(
        target_table(F.col("file_name")).alias("table_name"), "file_name", "line_no", "received_at", "line", split_fields(F.col("line")).alias("fields")) \
        .where(F.col("table_name").isNotNull())
    reason = F.lit(None).cast("string")
    for table, schema in BRONZE.items():
        reason = F.when(F.col("table_name") == table, reject_reason(F.col("line"), F.col("fields"), schema)).otherwise(reason)
    return routed.select("table_name", "file_name", "line_no", "received_at", "fields", reason.alias("reason"))


def accepted_rows(parsed: DataFrame, table: str, *keep: str) -> DataFrame:
    """Typed rows of one bronze table from classified lines."""
    rows = parsed.where((F.col("table_name") == table) & F.col("reason").isNull())
    return rows.select(*keep, *typed_columns(F.col("fields"), BRONZE[table]))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: every rejected line with its target table and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "table_name", "reason")


def read_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all CSV files under ``root`` in the layout :func:`parse_lines` reads.

    The files of a table lie in its folder, such as ``source_crm/cust_info/``, or
    are one file or folder of that name with the ending ``.csv``. Only a newline
    ends a line. Large files are read in parallel splits: lines are numbered
    within their split, and the line counts of a file's earlier splits, one row
    per split, are added."""
    meta = F.col("_metadata")
    place = r"^.*/(source_(?:crm|erp))/([^/]+?)(?:\.csv)?(?:/[^/]*)?\z"
    folder = F.concat_ws("/", *[F.regexp_extract(meta["file_path"], place, n) for n in (1, 2)], meta["file_name"])
    lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv").select(
        folder.alias("file_name"), meta["file_block_start"].alias("_split"), F.monotonically_increasing_id().alias("_id"),
        meta["file_modification_time"].alias("received_at"), F.col("value").alias("line"))
    # Stored, so that the numbers given to the lines stay the same in later reads.
    ensure_checkpoint_dir(spark)
    lines = lines.checkpoint()
    splits = lines.groupBy("file_name", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return lines.join(splits, ["file_name", "_split"]).select(
        "file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "received_at", "line")
