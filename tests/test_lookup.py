"""Lookups give the same rows whether the dimension is broadcast or shuffled with salted hot keys."""

from pyspark.sql import functions as F

from starmart.operators import left_lookup
from starmart.operators.lookup import hot_keys


def test_salted_lookup_equals_plain_left_join(spark):
    # Made-up rows for the test. A third of the rows share key 0; some keys are NULL, some match nothing,
    # key 0 and key 5 have two dimension rows each (fan-out).
    facts = spark.range(0, 60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.col("id") % 500).alias("k"), F.col("id").alias("v"))
    dims = spark.range(0, 400).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("attr")).union(
        spark.createDataFrame([(0, -1), (5, -5)], "dk long, attr long"))
    want = facts.join(dims, facts.k == dims.dk, "left").select("k", "v", "attr")
    spark.conf.set("starmart.skew.hotRows", "1000")
    try:
        assert hot_keys(facts.withColumnRenamed("k", "key"), "key", 1000).collect()[0][0] == 0
        shuffled = left_lookup(facts, dims, F.col("k"), "dk", limit=0).select("k", "v", "attr")
        broadcast = left_lookup(facts, dims, F.col("k"), "dk").select("k", "v", "attr")
    finally:
        spark.conf.unset("starmart.skew.hotRows")
    for got in (shuffled, broadcast):
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_star_without_broadcasts_matches_reference(spark, fresh_warehouse):
    from starmart import jobs
    from starmart.plans import gold, reports

    from .conftest import data_dir
    from .oracle import assert_same

    folder = data_dir("odd")
    spark.conf.set("starmart.broadcast.maxRows", "0")
    spark.conf.set("starmart.skew.hotRows", "200")
    try:
        assert_same(jobs.fact_sales(spark, folder), gold.FACT_SALES_SQL, folder)
        assert_same(jobs.sales_by_country(spark, folder), reports.SALES_BY_COUNTRY_SQL, folder)
        assert_same(jobs.fact_sales_as_of_version(spark, folder), reports.FACT_SALES_AS_OF_VERSION_SQL, folder)
    finally:
        spark.conf.unset("starmart.broadcast.maxRows")
        spark.conf.unset("starmart.skew.hotRows")


def test_rows_without_a_key_are_spread(spark):
    facts = spark.range(20_000).select(F.lit(None).cast("bigint").alias("k"), "id")
    dims = spark.range(10).select(F.col("id").alias("dk"), F.col("id").alias("attr"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left_lookup(facts, dims, F.col("k"), "dk", limit=0)
        largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert largest[1] == 20_000 and largest[0] < 10_000


def test_salting_does_not_depend_on_reused_exchanges(spark):
    facts = spark.range(30_000).select((F.col("id") % 3).alias("k"), "id")
    dims = spark.range(3).select(F.col("id").alias("dk"), F.col("id").alias("attr"))
    spark.conf.set("starmart.skew.hotRows", "9990")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert left_lookup(facts, dims, F.col("k"), "dk", limit=0).where(F.col("k").eqNullSafe(F.col("attr"))).count() == 30_000
    finally:
        spark.conf.unset("starmart.skew.hotRows")
        spark.conf.unset("spark.sql.exchange.reuse")
