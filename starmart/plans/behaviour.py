"""What customers do over time: prices they paid before, when they order again, how
many buy in a period, what they buy next, and when a category's sales change."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import customer_id_from_text, join_key, month_start
from ..sources import ensure_checkpoint_dir
from .analytics import monthly_category_sales
from .silver import silver_sql

# Registers of a sketch, as a power of two: a standard error of 0.8 percent.
SKETCH_SIZE = 14


def previous_price_paid(sales: DataFrame) -> DataFrame:
    """Each silver order line with what the same customer last paid for the same product.

    A row per line with ``previous_date``, the latest earlier day on which the
    product was bought at a known price, ``previous_price``, that day's highest, and
    ``price_change``. Lines without customer, product or date have no earlier
    purchase, and as they are not looked up, they don't gather in one task."""
    keys, day = {"_customer": customer_id_from_text("sls_cust_id"), "_product": join_key("sls_prd_key")}, F.unix_date("sls_order_dt")
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_price", *[c.alias(n) for n, c in keys.items()])
    known = F.col("_customer").isNotNull() & F.col("_product").isNotNull() & F.col("sls_order_dt").isNotNull()
    # The latest day comes first in the struct, then the price.
    paid = F.when(F.col("sls_price").isNotNull(), F.struct("sls_order_dt", "sls_price"))
    earlier = Window.partitionBy("_customer", "_product").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    found = lines.where(known).withColumn("_last", F.max(paid).over(earlier))
    return found.unionByName(lines.where(~known), allowMissingColumns=True).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_price",
        F.col("_last.sls_order_dt").alias("previous_date"), F.col("_last.sls_price").alias("previous_price"),
        (F.col("sls_price").cast("bigint") - F.col("_last.sls_price")).alias("price_change"))


def time_to_next_order(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Share of customers who have not ordered again, by days since an order (a Kaplan-Meier estimate).

    Every order day starts a wait that the customer's next one ends; the last one
    still runs on the run date. One row per length at which waits ended."""
    bought = sales.select(customer_id_from_text("sls_cust_id").alias("customer"), F.col("sls_order_dt").alias("day")) \
        .where(F.col("customer").isNotNull() & (F.col("day") <= F.lit(as_of.date()))).distinct()
    following = F.lead("day").over(Window.partitionBy("customer").orderBy("day"))
    waits = bought.select("day", following.alias("next")).groupBy(F.datediff(F.coalesce("next", F.lit(as_of.date())), "day").alias("days")) \
        .agg(F.count("next").alias("reordered"), F.count_if(F.col("next").isNull()).alias("still_waiting"))
    # From here on there is a row per length in days, so single tasks are enough.
    longest_first = Window.orderBy(F.desc("days"))
    at_risk = waits.withColumn("at_risk", F.sum(F.col("reordered") + F.col("still_waiting")).over(longest_first)).where("reordered > 0")
    share = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "reordered", "still_waiting", share.alias("share_waiting"))


def daily_customers(fact: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of each order day, to be stored and merged for any period."""
    return fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull()) \
        .groupBy("order_date").agg(F.hll_sketch_agg("customer_key", F.lit(SKETCH_SIZE)).alias("customers"))


def customers_in_any_period(daily: DataFrame) -> DataFrame:
    """Estimated distinct customers from every month to every later one, from the daily sketches.

    Per first month, the sketches of the following months are merged one after another."""
    months = daily.groupBy(month_start("order_date").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    ensure_checkpoint_dir(daily.sparkSession)
    months = months.checkpoint()
    periods = months.select(F.col("month").alias("from_month")).join(F.broadcast(months), F.col("from_month") <= F.col("month"))
    so_far = F.hll_union_agg("customers").over(Window.partitionBy("from_month").orderBy("month"))
    return periods.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(so_far).cast("double").alias("approx_customers"))


def best_runs(values: list[int]) -> list[tuple[int, int]]:
    """Cuts a series into runs ``start, end`` with the least squared distance from their means plus a price per cut.

    The price is ln(n) times the mean squared step. Sums are exact fractions, so
    equal ones are equal: fewer cuts win, then the earlier first cut."""
    n = len(values)
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    price = Fraction(math.log(n)) * Fraction(sum(steps), max(1, len(steps)))
    sums, squares = [list(accumulate(v, initial=0)) for v in (values, [v * v for v in values])]
    best: dict[int, tuple[Fraction, int, int]] = {n: (-price, -1, n)}
    for i in reversed(range(n)):
        best[i] = min((squares[j] - squares[i] - Fraction((sums[j] - sums[i]) ** 2, j - i) + price + best[j][0], best[j][1] + 1, j)
                      for j in range(i + 1, n + 1))
    runs, at = [], 0
    while at < n:
        runs.append((at, best[at][2]))
        at = best[at][2]
    return runs


def category_sales_breaks(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Periods in which a category's monthly sales kept their level: ``category, run, from_month, to_month, months, mean_sales``.

    Months without sales are skipped. A task gets one row per month of a category."""
    def split(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("order_month")
        months, values = group["order_month"].tolist(), [int(v) for v in group["total_sales"]]
        runs = best_runs(values)
        return pd.DataFrame({"category": group["category"].iloc[0], "run": range(1, len(runs) + 1), "from_month": [months[a] for a, _ in runs],
                             "to_month": [months[b - 1] for _, b in runs], "months": [b - a for a, b in runs],
                             "mean_sales": [sum(values[a:b]) / (b - a) for a, b in runs]})

    return monthly_category_sales(fact, products).groupBy("category") \
        .applyInPandas(split, "category string, run int, from_month date, to_month date, months int, mean_sales double")


def purchase_sequences(sales: DataFrame, min_customers: int = 50, min_share: float = 0.01) -> DataFrame:
    """Sequences of products that many customers buy in this order, on different days: ``products, length, support, confidence``.

    Found by Spark's PrefixSpan over each customer's days. ``confidence`` is the
    share of those who followed the sequence up to its last product."""
    from pyspark.ml.fpm import PrefixSpan

    ensure_checkpoint_dir(sales.sparkSession)
    bought = sales.select(customer_id_from_text("sls_cust_id").alias("customer"), F.col("sls_order_dt").alias("day"), join_key("sls_prd_key").alias("product")) \
        .dropna()
    days = bought.groupBy("customer", "day").agg(F.sort_array(F.collect_set("product")).alias("products"))
    histories = days.groupBy("customer").agg(F.sort_array(F.collect_list(F.struct("day", "products")))["products"].alias("sequence")).checkpoint()
    customers = histories.count()
    empty = sales.sparkSession.createDataFrame([], "products array<string>, length int, support bigint, confidence double")
    least = max(min_customers, math.ceil(min_share * customers))
    if customers < least:
        return empty
    # Half a customer less, so that rounding can't lose a sequence at the limit.
    miner = PrefixSpan(minSupport=(least - 0.5) / customers, maxPatternLength=2 ** 31 - 1)
    found = miner.findFrequentSequentialPatterns(histories).where(F.forall("sequence", lambda day: F.size(day) == 1)) \
        .select(F.flatten("sequence").alias("products"), F.col("freq").alias("support")).checkpoint()
    start = found.select(F.col("products").alias("start"), F.col("support").alias("before"))
    longer = found.where(F.size("products") > 1).withColumn("start", F.slice("products", F.lit(1), F.size("products") - 1))
    return longer.join(start, "start").select("products", F.size("products").alias("length"), "support", (F.col("support") / F.col("before")).alias("confidence"))


# Reference SQL (DuckDB) over the bronze tables, as used by the tests.
_CUSTOMER = "CASE WHEN regexp_full_match(trim(sls_cust_id, ' '), '[0-9]+') THEN TRY_CAST(trim(sls_cust_id, ' ') AS BIGINT) END"

PREVIOUS_PRICE_PAID_SQL = silver_sql(f""", lines AS (SELECT *, {_CUSTOMER} AS c, upper(rtrim(sls_prd_key, ' ')) AS p FROM ss),
daily AS (SELECT c, p, sls_order_dt AS d, max(sls_price) AS price FROM lines WHERE sls_price IS NOT NULL GROUP BY 1, 2, 3)
SELECT l.sls_ord_num, l.sls_prd_key, l.sls_cust_id, l.sls_order_dt, l.sls_price, d AS previous_date, price AS previous_price,
  CAST(l.sls_price AS BIGINT) - price AS price_change
FROM lines l ASOF LEFT JOIN daily ON l.c = daily.c AND l.p = daily.p AND l.sls_order_dt > daily.d""")

TIME_TO_NEXT_ORDER_SQL = silver_sql(f""", bought AS (SELECT DISTINCT {_CUSTOMER} AS c, sls_order_dt AS d FROM ss
  WHERE {_CUSTOMER} IS NOT NULL AND sls_order_dt <= DATE '2025-01-01'),
waits AS (SELECT d, lead(d) OVER (PARTITION BY c ORDER BY d) AS n FROM bought),
lengths AS (SELECT date_diff('day', d, coalesce(n, DATE '2025-01-01')) AS days, n IS NOT NULL AS ended FROM waits),
counts AS (SELECT days, (SELECT count(*) FROM lengths o WHERE o.days >= l.days) AS at_risk, count(*) FILTER (WHERE ended) AS reordered,
  count(*) FILTER (WHERE NOT ended) AS still_waiting FROM lengths l GROUP BY days HAVING bool_or(ended))
SELECT days, at_risk, reordered, still_waiting, product(1 - reordered / at_risk) OVER (ORDER BY days) AS share_waiting FROM counts""")
