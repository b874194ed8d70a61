"""CSV files round-trip through the file source: written by Spark, read back by position."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import BRONZE, MAX_TEXT_LENGTH, SOURCE_FOLDERS
from starmart.sources import read_bronze
from starmart.sources.csv_lines import accepted_rows, parse_lines, read_csv_files

from .conftest import data_dir


def _blank_to_null(df):
    """CSV has no way to tell an empty text from NULL; both read back as NULL."""
    return df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def test_csv_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    tables = read_bronze(spark, data_dir("sf0.001"))
    for folder, table in SOURCE_FOLDERS.items():
        (tables[table].write.option("header", True).option("quote", "\u0000")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
         .option("emptyValue", "").csv(f"{root}/source_crm/{folder}"))
    parsed = parse_lines(read_csv_files(spark, root))
    rejected = 0
    for table, schema in BRONZE.items():
        got = accepted_rows(parsed, table)
        short = F.lit(True)
        for f in schema.fields:
            if isinstance(f.dataType, T.StringType):
                short = short & F.coalesce(F.length(f.name) <= MAX_TEXT_LENGTH, F.lit(True))
        want = _blank_to_null(tables[table].where(short))
        rejected += tables[table].where(~short).count()
        assert got.count() == want.count(), table
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, table
    reasons = {r.reason for r in parsed.where(F.col("reason").isNotNull()).collect()}
    assert parsed.where(F.col("reason").isNotNull()).count() == rejected and reasons <= {"too_long"}
