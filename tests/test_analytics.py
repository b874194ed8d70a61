"""Estimates, samples, baskets, segments and forecasts against exact or brute-force answers."""

import datetime as dt
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from starmart import jobs
from starmart.warehouse import Warehouse

from .conftest import data_dir

AS_OF = dt.datetime(2025, 1, 1)


def test_customer_clusters_cover_every_buying_customer(spark):
    folder = data_dir("sf0.001")
    clusters = jobs.customer_clusters(spark, folder)
    wh = Warehouse(spark, folder)
    buyers = wh.fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_key").distinct()
    assert clusters.count() == buyers.count() == clusters.select("customer_key").distinct().count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
    means = [r[1] for r in clusters.groupBy("cluster").agg(F.avg("monetary")).orderBy("cluster").collect()]
    assert means == sorted(means)
