"""Dense surrogate keys equal a global row number, whatever the partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import dense_number


def test_dense_number_equals_row_number(spark):
    # A hot leading value (a third of all rows share k = 0), NULLs and exact repeats.
    df = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 97).alias("k"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 13).cast("int").alias("t"),
        (F.col("id") % 5000).alias("u"),
    ).repartition(13)
    order = [F.col("k").asc_nulls_first(), F.col("t").asc_nulls_first(), F.col("u").asc_nulls_first()]
    numbered = dense_number(df, order, "key")
    keys = numbered.agg(F.min("key"), F.max("key"), F.count_distinct("key"), F.count(F.lit(1))).first()
    assert tuple(keys) == (1, 30_000, 30_000, 30_000)
    expected = df.select("*", F.row_number().over(Window.orderBy(*order)).alias("rn"))
    got = numbered.groupBy("k", "t", "u").agg(F.min("key").alias("lo"), F.max("key").alias("hi"))
    want = expected.groupBy("k", "t", "u").agg(F.min("rn").alias("lo"), F.max("rn").alias("hi"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dense_number_of_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert dense_number(df, ["k"], "key").count() == 0
