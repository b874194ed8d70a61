"""Business reports over the star and the cleaned sales.

The fact is the large table. Reports that need dimension attributes first
reduce the fact to one row per surrogate key (sums and counts are partial
aggregates, so a customer holding a large share of all lines is combined
inside each task), and only then join the dimension on its unique key. Distinct
counts that cannot be pre-summed (orders per category, for instance) join the
narrow dimension projection to the fact through a size-checked lookup instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import join_key, month_start, product_number, whole_years_between
from ..operators import dense_number, left_lookup, validity_end
from ..sources import ensure_checkpoint_dir
from .gold import FACT_SALES_SQL
from .silver import SILVER_SALES_SQL, clean_sales_expressions, product_version_order

Layers = dict[str, DataFrame]


def _sum(c: str) -> Column:
    return F.sum(F.col(c)).cast("bigint")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("bigint")


def _count() -> Column:
    return F.count(F.lit(1))


def _attach(top: DataFrame, dim: DataFrame, key: str, *columns: str) -> DataFrame:
    """Dimension columns for a handful of ranked rows.

    The ranked rows are broadcast into a scan of the dimension, so a large
    dimension is never shuffled for them. Their keys come from the dimension,
    so the inner join keeps every ranked row."""
    return dim.select(key, *columns).join(F.broadcast(top), key)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank 1..n.

    ``orderBy().limit()`` plans a per-task top-n before the final merge, so only
    ``n`` rows per task move; the rank window then runs over ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# -- time series ------------------------------------------------------------

def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def sales_by_month(fact: DataFrame) -> DataFrame:
    return _dated(fact).groupBy(month_start("order_date").alias("order_month")).agg(
        _sum("sales_amount").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
    )


def sales_by_year(fact: DataFrame) -> DataFrame:
    return _dated(fact).groupBy(F.year("order_date").alias("order_year")).agg(
        _sum("sales_amount").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
    )


def running_total_sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue and its running total. The window runs over one row per
    calendar month, a table whose size is bounded by the calendar."""
    monthly = _dated(fact).groupBy(month_start("order_date").alias("order_month")) \
        .agg(_sum0("sales_amount").alias("total_sales"))
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_total", F.sum("total_sales").over(running).cast("bigint"))


def moving_average_price_by_month(fact: DataFrame) -> DataFrame:
    monthly = _dated(fact).where(F.col("price").isNotNull()) \
        .groupBy(month_start("order_date").alias("order_month")).agg(F.avg("price").alias("avg_price"))
    last3 = Window.orderBy("order_month").rowsBetween(-2, 0)
    return monthly.withColumn("moving_avg_price", F.avg("avg_price").over(last3))


def _first_months(fact: DataFrame) -> DataFrame:
    """Each customer's month of first order."""
    return fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()) \
        .groupBy("customer_key").agg(month_start(F.min("order_date")).alias("first_month"))


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    per_month = _first_months(fact).groupBy("first_month").agg(_count().alias("new_customers"))
    running = Window.orderBy("first_month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative_customers", F.sum("new_customers").over(running).cast("bigint"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers active per month after their first-order month, per cohort."""
    active = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_key", month_start("order_date").alias("order_month")).distinct()
    # The first month is the earliest active month, so the fact is read once.
    cohorts = active.groupBy("customer_key").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    offsets = active.join(cohorts, "customer_key").select(
        "cohort_month", "customer_key",
        F.months_between("order_month", "cohort_month").cast("int").alias("month_offset"))
    counted = offsets.groupBy("cohort_month", "month_offset").agg(_count().alias("active_customers"))
    return counted.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"))


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Ship and due lead times per order month over the cleaned lines."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    ship_days = F.datediff("sls_ship_dt", "sls_order_dt")
    return dated.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        _count().alias("lines"),
        F.avg(ship_days).alias("avg_ship_days"),
        F.max(ship_days).alias("max_ship_days"),
        F.avg(F.datediff("sls_due_dt", "sls_order_dt")).alias("avg_due_days"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_ship_lines"),
    )


def sales_by_weekday(fact: DataFrame) -> DataFrame:
    """Lines, revenue and orders per weekday of order date (1 = Sunday ... 7 = Saturday)."""
    return _dated(fact).groupBy(F.dayofweek("order_date").alias("weekday")).agg(
        _count().alias("lines"),
        _sum("sales_amount").alias("total_sales"),
        F.count_distinct("order_number").alias("orders"),
    )


def repeat_purchase_rate(fact: DataFrame, months: int = 12) -> DataFrame:
    """Per yearly cohort (year of first order), the customers who order again on a
    later day within ``months`` months of their first order."""
    dated = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_key", "order_date").distinct()
    first = dated.groupBy("customer_key").agg(F.min("order_date").alias("first_order"))
    later = dated.join(first, "customer_key").where(F.col("order_date") > F.col("first_order")) \
        .groupBy("customer_key").agg(F.min("order_date").alias("next_order"))
    per_customer = first.join(later, "customer_key", "left").select(
        F.year("first_order").alias("cohort_year"),
        (F.col("next_order") <= F.add_months("first_order", months)).alias("_repeat"))
    return per_customer.groupBy("cohort_year").agg(
        _count().alias("customers"), F.count_if(F.col("_repeat")).alias("repeat_customers")
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


# -- per customer -----------------------------------------------------------

def _customer_totals(fact: DataFrame) -> DataFrame:
    """Fact reduced to one row per customer key (NULL key included)."""
    return fact.groupBy("customer_key").agg(
        _sum("sales_amount").alias("total_sales"), _sum("quantity").alias("total_quantity"))


def _with_customer(totals: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    dims = customers.select(F.col("customer_key").alias("_ck"), *columns)
    return left_lookup(totals, dims, F.col("customer_key"), "_ck")


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = _with_customer(_customer_totals(fact), customers, "country")
    return per_customer.groupBy("country").agg(
        _sum("total_sales").alias("total_sales"), _sum("total_quantity").alias("total_quantity"),
        F.count("customer_key").alias("customers"))


def sales_by_gender_and_marital_status(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = _with_customer(_customer_totals(fact), customers, "gender", "marital_status")
    return per_customer.groupBy("gender", "marital_status").agg(
        _sum("total_sales").alias("total_sales"), F.count("customer_key").alias("customers"))


def customers_by_country(customers: DataFrame) -> DataFrame:
    return customers.groupBy("country").agg(
        _count().alias("dimension_rows"), F.count_distinct("customer_id").alias("customers"))


def customer_age_bands(fact: DataFrame, customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    age = whole_years_between("birthdate", F.lit(as_of.date()))
    bands = customers.select("customer_key", (F.floor(age / 10) * 10).cast("int").alias("age_band"))
    sales = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key") \
        .agg(F.sum("sales_amount").alias("_sales"))
    joined = bands.join(sales, "customer_key", "left")
    return joined.groupBy("age_band").agg(
        F.count_distinct("customer_key").alias("customers"), _sum0("_sales").alias("total_sales"))


def order_count_distribution(fact: DataFrame) -> DataFrame:
    per_customer = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key") \
        .agg(F.count_distinct("order_number").alias("orders"))
    return per_customer.groupBy("orders").agg(_count().alias("customers"))


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    per_customer = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        _sum0("sales_amount").alias("total_sales"), F.count_distinct("order_number").alias("orders"))
    top = _ranked(per_customer, [F.col("total_sales").desc(), F.col("customer_key").asc()], n)
    return _attach(top, customers, "customer_key", "first_name", "last_name").select(
        F.col("rank").cast("int"), "customer_key", "first_name", "last_name", "total_sales", "orders")


def _orders_and_partners(fact: DataFrame, key: str, partner: str, partners: str, first: str, last: str) -> DataFrame:
    """Per ``key`` its orders, totals and first and last order date, and how many different ``partner`` keys it has.

    Two distinct counts in one aggregate would copy every line for each of them.
    Here the lines are reduced to one row per order, and apart from that to the
    different pairs of keys."""
    lines = fact.where(F.col(key).isNotNull())
    orders = lines.groupBy(key, "order_number").agg(
        F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_quantity"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    totals = orders.groupBy(key).agg(
        F.count("order_number").alias("orders"), _sum("_sales").alias("total_sales"), _sum("_quantity").alias("total_quantity"),
        F.min("_first").alias(first), F.max("_last").alias(last))
    return totals.join(lines.select(key, partner).distinct().groupBy(key).agg(F.count(partner).alias(partners)), key)


def customer_report(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = _orders_and_partners(fact, "customer_key", "product_key", "products", "first_order", "last_order")
    lifespan = ((F.year("last_order") - F.year("first_order")) * 12
                + F.month("last_order") - F.month("first_order")).cast("int")
    report = _with_customer(per_customer, customers, "customer_number")
    return report.select("customer_key", "customer_number", "orders", "total_sales", "total_quantity",
                         "products", "first_order", "last_order", lifespan.alias("lifespan_months"))


# -- per product ------------------------------------------------------------

def _product_revenue(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("product_key").isNotNull()).groupBy("product_key") \
        .agg(_sum0("sales_amount").alias("total_sales"))


def _with_product(df: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    dims = products.select(F.col("product_key").alias("_pk"), *columns)
    return left_lookup(df, dims, F.col("product_key"), "_pk")


def top_products_by_revenue(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    top = _ranked(_product_revenue(fact), [F.col("total_sales").desc(), F.col("product_key").asc()], n)
    return _attach(top, products, "product_key", "product_name").select(
        F.col("rank").cast("int"), "product_key", "product_name", "total_sales")


def bottom_products_by_revenue(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    bottom = _ranked(_product_revenue(fact), [F.col("total_sales").asc(), F.col("product_key").asc()], n)
    return _attach(bottom, products, "product_key", "product_name").select(
        F.col("rank").cast("int"), "product_key", "product_name", "total_sales")


def top_products_per_category(fact: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Top products within each category; the rank filter becomes a per-task
    group limit before the shuffle, so a large category moves only ``n`` rows per task."""
    revenue = _with_product(_product_revenue(fact), products, "category", "product_name")
    order = Window.partitionBy("category").orderBy(F.col("total_sales").desc(), F.col("product_key").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("category", F.col("rank").cast("int"), "product_key", "product_name", "total_sales")


def _product_totals(fact: DataFrame) -> DataFrame:
    """Fact reduced to one row per product key (NULL key included)."""
    return fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_qty"))


def sales_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _with_product(_product_totals(fact), products, "product_line")
    return per_product.groupBy("product_line").agg(
        _sum("_sales").alias("total_sales"), _sum("_qty").alias("total_quantity"),
        F.count("product_key").alias("products"))


def category_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods (quantity times the product's cost) and margin per category."""
    per_product = _with_product(_product_totals(fact).where(F.col("product_key").isNotNull()), products,
                                "category", "product_cost")
    cost = F.when(F.col("product_cost").isNotNull(), F.col("_qty") * F.col("product_cost"))
    summed = per_product.groupBy("category").agg(
        _sum0("_sales").alias("total_sales"), F.coalesce(F.sum(cost), F.lit(0)).cast("bigint").alias("total_cost"))
    return summed.withColumn("margin", F.col("total_sales") - F.col("total_cost"))


def category_share_of_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each category in total revenue. The share window runs over one row
    per category, a small table."""
    per_product = _with_product(_product_totals(fact), products, "category")
    per_category = per_product.groupBy("category").agg(_sum0("_sales").alias("total_sales"))
    total = F.sum("total_sales").over(Window.partitionBy())
    return per_category.withColumn("share_pct", F.try_divide(F.col("total_sales") * 100.0, total))


def sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    lines = _with_product(fact, products, "category", "sub_category")
    return lines.groupBy("category", "sub_category").agg(
        _sum("sales_amount").alias("total_sales"), _sum("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("orders"))


def product_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _orders_and_partners(fact, "product_key", "customer_key", "customers", "first_sale", "last_sale")
    report = _with_product(per_product, products, "product_number", "product_name", "category")
    price = F.when(F.col("total_quantity") != 0, F.col("total_sales") / F.col("total_quantity"))
    return report.select("product_key", "product_number", "product_name", "category", "orders", "customers",
                         "total_sales", "total_quantity", "first_sale", "last_sale",
                         price.cast("double").alias("avg_selling_price"))


def product_yearly_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    yearly = fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull()) \
        .groupBy("product_key", F.year("order_date").alias("order_year")) \
        .agg(_sum0("sales_amount").alias("total_sales"))
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_sales = F.when(prev_year == F.col("order_year") - 1, F.lag("total_sales").over(by_year))
    scored = yearly.select(
        "product_key", "order_year", "total_sales",
        F.avg("total_sales").over(per_product).alias("avg_yearly_sales"),
        prev_sales.cast("bigint").alias("prev_year_sales"))
    named = _with_product(scored, products, "product_name")
    return named.select(
        "product_key", "product_name", F.col("order_year").cast("int"), "total_sales", "avg_yearly_sales",
        (F.col("total_sales") - F.col("avg_yearly_sales")).alias("diff_from_avg"),
        "prev_year_sales", (F.col("total_sales") - F.col("prev_year_sales")).alias("yoy_change"))


# -- over the cleaned lines -------------------------------------------------

def order_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        _count().alias("lines"),
        _sum("sls_sales").alias("total_sales"),
        _sum("sls_quantity").alias("total_quantity"),
        F.count_distinct("sls_prd_key").alias("products"),
        F.min("sls_order_dt").alias("order_date"),
    )


def product_cost_changes(bronze_products: DataFrame) -> DataFrame:
    """Cost change from each product version to the next, in version order."""
    partition, order = product_version_order()
    w = Window.partitionBy(partition).orderBy(*order)
    cost = F.coalesce(F.col("prd_cost"), F.lit(0))
    versions = bronze_products.select(
        "prd_id", product_number("prd_key").alias("prd_key"), F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.lag(cost).over(w).alias("previous_cost"), cost.alias("cost"), F.row_number().over(w).alias("_n"))
    return versions.where(F.col("_n") > 1).select(
        "prd_id", "prd_key", "prd_start_dt", "previous_cost", "cost",
        (F.col("cost") - F.col("previous_cost")).alias("cost_change"))


def fact_sales_as_of_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleaned line joined to the product version valid on its order date.

    An equi-join on the product number with the validity range as an extra
    join condition. Versions are few per product, so the version table is
    broadcast when its size allows; otherwise the products that sell
    everywhere are salted across buckets."""
    versions = products.select(
        join_key("prd_key").alias("_pn"), F.col("prd_start_dt").alias("_start"), F.col("prd_end_dt").alias("_end"),
        F.col("prd_id").alias("product_id"), "cat_id", F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"))
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity", "sls_price")

    def valid_on_order_date(left: DataFrame, right: DataFrame) -> Column:
        return ((right["_start"] <= left["sls_order_dt"])
                & (right["_end"].isNull() | (right["_end"] >= left["sls_order_dt"])))

    joined = left_lookup(lines, versions, join_key("sls_prd_key"), "_pn", condition=valid_on_order_date)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        "product_id", "cat_id", "product_cost", "product_line")


# Ranked customers whose running totals one task adds up.
PARETO_BLOCK = 100_000


def pareto_customers(fact: DataFrame) -> DataFrame:
    """Customers ranked by revenue with their cumulative share, and how many of them bring 80 percent of it.

    Running totals are added up per block of ranks; a block starts from the sum
    of the blocks before it, so no task sees all customers."""
    totals = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key") \
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("total_sales"))
    ensure_checkpoint_dir(fact.sparkSession)
    ranked = dense_number(totals, [F.desc("total_sales"), F.asc("customer_key")], "rank") \
        .withColumn("_block", F.floor((F.col("rank") - 1) / PARETO_BLOCK)).checkpoint()
    blocks = ranked.groupBy("_block").agg(F.sum("total_sales").alias("_sum"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))) \
        .withColumn("_all", F.sum("_sum").over(Window.partitionBy()))
    inside = Window.partitionBy("_block").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    running = ranked.join(F.broadcast(blocks), "_block") \
        .withColumn("cumulative_sales", F.col("_before") + F.sum("total_sales").over(inside))
    enough = running.where((F.col("_all") > 0) & (F.col("cumulative_sales") * 5 >= F.col("_all") * 4)) \
        .agg(F.min("rank").alias("customers_for_80_pct"))
    share = F.when(F.col("_all") > 0, F.col("cumulative_sales") * 100.0 / F.col("_all"))
    return running.crossJoin(F.broadcast(enough)).select("rank", "customer_key", "total_sales", "cumulative_sales",
                                                    share.alias("cumulative_pct"), "customers_for_80_pct")


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by order year, customer country and product category with every subtotal.

    ``all_years``, ``all_countries`` and ``all_categories`` tell a subtotal from
    a missing value. Sums are added up from those of the finest combinations. For
    the distinct counts, each order and each customer first gathers its own few
    combinations and then counts once in every subtotal that these belong to, so
    no line is copied for the eight groupings. Subtotals meet by a 64-bit hash."""
    country = customers.select("customer_key", "country")
    category = products.select("product_key", "category")
    keyed = left_lookup(left_lookup(fact, country, F.col("customer_key"), "customer_key"), category, F.col("product_key"), "product_key") \
        .withColumn("order_year", F.year("order_date"))
    totals = {"order_year": "all_years", "country": "all_countries", "category": "all_categories"}

    def subtotal(value: Callable[[str], Column], over: Callable[[str], Column]) -> Column:
        return F.xxhash64(*[c for d in totals for c in (over(d), ~over(d) & value(d).isNull(), F.when(~over(d), value(d)))])

    def subtotals(own: Column) -> Column:
        chosen = [c for n in range(len(totals) + 1) for c in combinations(totals, n)]
        return F.array(*[subtotal(lambda d: own[d], lambda d, c=c: F.lit(d in c)) for c in chosen])

    def holders(key: str, name: str) -> DataFrame:
        own = keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*totals)).alias("_own"))
        return own.select(F.explode(F.array_distinct(F.flatten(F.transform("_own", subtotals)))).alias("_subtotal")) \
            .groupBy("_subtotal").agg(_count().alias(name))

    finest = keyed.groupBy(*totals).agg(_count().alias("lines"), F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"))
    sums = finest.cube(*totals).agg(*[(F.grouping(d) == 1).alias(a) for d, a in totals.items()],
                                    F.sum("lines").alias("lines"), F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    found = sums.withColumn("_subtotal", subtotal(F.col, lambda d: F.col(totals[d])))
    return found.join(holders("order_number", "orders"), "_subtotal", "left").join(holders("customer_key", "customers"), "_subtotal", "left") \
        .drop("_subtotal").fillna(0, ["orders", "customers"])


def sales_reconciliation(bronze_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly sales in bronze, silver and gold, and how much repairs and join fan-out change them."""
    cleaned = clean_sales_expressions()
    raw, repaired = F.col("sls_sales"), cleaned["sls_sales"]
    zero = F.lit(0).cast("bigint")
    lines = bronze_sales.select(cleaned["sls_order_dt"].alias("day"), raw.alias("bronze"), repaired.alias("silver"),
                                zero.cast("int").alias("gold"), F.lit(1).alias("source_lines"), F.lit(0).alias("gold_lines"),
                                (~raw.eqNullSafe(repaired)).cast("int").alias("repaired_lines"))
    gold = fact.select(F.col("order_date").alias("day"), F.lit(0).alias("bronze"), F.lit(0).alias("silver"),
                       F.col("sales_amount").alias("gold"), F.lit(0).alias("source_lines"), F.lit(1).alias("gold_lines"),
                       F.lit(0).alias("repaired_lines"))
    sums = lines.unionByName(gold).groupBy(F.trunc("day", "month").alias("order_month")).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("source_lines", "gold_lines", "bronze", "silver", "gold", "repaired_lines")])
    return sums.select("order_month", "source_lines", "gold_lines", F.col("bronze").alias("bronze_sales"), F.col("silver").alias("silver_sales"),
                       F.col("gold").alias("gold_sales"), "repaired_lines", (F.col("gold_lines") - F.col("source_lines")).alias("fanout_lines"),
                       (F.col("silver") - F.col("bronze")).alias("repair_effect"), (F.col("gold") - F.col("silver")).alias("fanout_effect"))


def product_lifecycle(bronze_products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product number its versions, the sales while each was valid and the cost change from version to version.

    ``unversioned_lines`` counts the product's lines that no version covers.
    Sales are reduced to one row per product and day before they meet the
    versions."""
    raw = bronze_products.where(F.col("prd_key").isNotNull()).distinct()
    partition, order = product_version_order()
    order = [*order, *[F.col(c).asc_nulls_first() for c in ("prd_nm", "prd_cost", "prd_line", "prd_end_dt")]]
    history = Window.partitionBy(partition).orderBy(*order)
    cost = F.coalesce("prd_cost", F.lit(0))
    versions = raw.select(
        join_key(product_number("prd_key")).alias("product_number"), F.row_number().over(history).alias("version"),
        F.col("prd_id").alias("product_id"), F.col("prd_start_dt").cast("date").alias("start_date"),
        validity_end(F.col("prd_start_dt"), partition, order).alias("end_date"), cost.alias("cost"),
        (cost - F.lag(cost).over(history)).alias("cost_change"))
    days = sales.groupBy(join_key("sls_prd_key").alias("_number"), F.col("sls_order_dt").alias("_day")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sls_sales").alias("_sales"), F.sum("sls_quantity").alias("_quantity"))
    ensure_checkpoint_dir(sales.sparkSession)
    numbered = versions.withColumn("_version", F.monotonically_increasing_id()).checkpoint()
    periods = numbered.select("_version", F.col("product_number").alias("_key"), "start_date", "end_date")

    def valid(day: DataFrame, version: DataFrame) -> Column:
        return (version["start_date"] <= day["_day"]) & (version["end_date"].isNull() | (version["end_date"] >= day["_day"]))

    # A day that no version covers keeps a row without a version.
    sums = left_lookup(days, periods, F.col("_number"), "_key", condition=valid).groupBy("_version", "_number") \
        .agg(*[F.sum(c).alias(c) for c in ("_lines", "_sales", "_quantity")]).checkpoint()
    sold = sums.where(F.col("_version").isNotNull()).drop("_number")
    open_days = sums.where(F.col("_version").isNull()).select(F.col("_number").alias("product_number"), F.col("_lines").alias("_open"))

    def total(name: str, to: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(to)

    return numbered.join(sold, "_version", "left").join(open_days, "product_number", "left").select(
        "product_number", "version", "product_id", "start_date", "end_date", "cost", "cost_change", total("_lines", "lines"),
        total("_sales", "total_sales"), total("_quantity", "total_quantity"), total("_open", "unversioned_lines"))


# Reference SQL (DuckDB) over the bronze tables, as used by the tests.
def _star(select: str) -> str:
    from .gold import star_sql
    return star_sql(select)


def _silver(select: str) -> str:
    from .silver import silver_sql
    return silver_sql(select)


SALES_BY_MONTH_SQL = _star("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS customers,
  count(DISTINCT order_number) AS orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

SALES_BY_YEAR_SQL = _star("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS customers,
  count(DISTINCT order_number) AS orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

RUNNING_TOTAL_SALES_BY_MONTH_SQL = _star("""
SELECT order_month, total_sales,
  CAST(sum(total_sales) OVER (ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m
""")

MOVING_AVERAGE_PRICE_BY_MONTH_SQL = _star("""
SELECT order_month, avg_price, avg(avg_price) OVER (ORDER BY order_month ROWS 2 PRECEDING) AS moving_avg_price
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, avg(price) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL AND price IS NOT NULL GROUP BY 1) m
""")

NEW_CUSTOMERS_BY_MONTH_SQL = _star("""
SELECT first_month, new_customers,
  CAST(sum(new_customers) OVER (ORDER BY first_month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_customers
FROM (SELECT first_month, count(*) AS new_customers FROM (
        SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month FROM fact_sales
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) f GROUP BY 1) m
""")

CUSTOMER_COHORT_RETENTION_SQL = _star("""
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS month_offset,
  s.cohort_size, count(DISTINCT a.customer_key) AS active_customers
FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) a
JOIN (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) c USING (customer_key)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM fact_sales
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) x GROUP BY 1) s
  ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
""")

SHIPPING_LEAD_TIMES_SQL = _silver("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
  avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
  avg(sls_due_dt - sls_order_dt) AS avg_due_days,
  count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_ship_lines
FROM ss WHERE sls_order_dt IS NOT NULL GROUP BY 1
""")

SALES_BY_COUNTRY_SQL = _star("""
SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
  count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1
""")

SALES_BY_GENDER_AND_MARITAL_STATUS_SQL = _star("""
SELECT c.gender, c.marital_status, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1, 2
""")

CUSTOMERS_BY_COUNTRY_SQL = _star("""
SELECT country, count(*) AS dimension_rows, count(DISTINCT customer_id) AS customers FROM dim_customers GROUP BY 1
""")

CUSTOMER_AGE_BANDS_SQL = _star("""
SELECT b.age_band, count(DISTINCT b.customer_key) AS customers, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
FROM (SELECT customer_key, CAST(10 * floor((year(DATE '2025-01-01') - year(birthdate)
        - CASE WHEN month(birthdate) < 1 OR (month(birthdate) = 1 AND day(birthdate) <= 1) THEN 0 ELSE 1 END) / 10)
        AS INTEGER) AS age_band FROM dim_customers) b
LEFT JOIN fact_sales f ON f.customer_key = b.customer_key GROUP BY 1
""")

ORDER_COUNT_DISTRIBUTION_SQL = _star("""
SELECT orders, count(*) AS customers FROM (
  SELECT customer_key, count(DISTINCT order_number) AS orders FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1) t
GROUP BY 1
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _star("""
SELECT CAST(row_number() OVER (ORDER BY t.total_sales DESC, t.customer_key) AS INTEGER) AS rank, t.customer_key,
  c.first_name, c.last_name, t.total_sales, t.orders
FROM (SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
        count(DISTINCT order_number) AS orders
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10) t
LEFT JOIN dim_customers c ON c.customer_key = t.customer_key
""")

CUSTOMER_REPORT_SQL = _star("""
SELECT t.customer_key, c.customer_number, t.orders, t.total_sales, t.total_quantity, t.products, t.first_order,
  t.last_order, CAST(12 * (year(t.last_order) - year(t.first_order)) + month(t.last_order) - month(t.first_order)
    AS INTEGER) AS lifespan_months
FROM (SELECT customer_key, count(DISTINCT order_number) AS orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
        CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT product_key) AS products,
        min(order_date) AS first_order, max(order_date) AS last_order
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1) t
LEFT JOIN dim_customers c ON c.customer_key = t.customer_key
""")

_PRODUCT_REVENUE = """(SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1)"""

TOP_PRODUCTS_BY_REVENUE_SQL = _star(f"""
SELECT CAST(row_number() OVER (ORDER BY t.total_sales DESC, t.product_key) AS INTEGER) AS rank, t.product_key,
  p.product_name, t.total_sales
FROM (SELECT * FROM {_PRODUCT_REVENUE} r ORDER BY total_sales DESC, product_key LIMIT 5) t
LEFT JOIN dim_products p ON p.product_key = t.product_key
""")

BOTTOM_PRODUCTS_BY_REVENUE_SQL = _star(f"""
SELECT CAST(row_number() OVER (ORDER BY t.total_sales, t.product_key) AS INTEGER) AS rank, t.product_key,
  p.product_name, t.total_sales
FROM (SELECT * FROM {_PRODUCT_REVENUE} r ORDER BY total_sales, product_key LIMIT 5) t
LEFT JOIN dim_products p ON p.product_key = t.product_key
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _star(f"""
SELECT category, rank, product_key, product_name, total_sales FROM (
  SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category ORDER BY r.total_sales DESC, r.product_key)
      AS INTEGER) AS rank, r.product_key, p.product_name, r.total_sales
  FROM {_PRODUCT_REVENUE} r LEFT JOIN dim_products p ON p.product_key = r.product_key) t
WHERE rank <= 3
""")

SALES_BY_PRODUCT_LINE_SQL = _star("""
SELECT p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
  count(DISTINCT f.product_key) AS products
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1
""")

CATEGORY_MARGIN_SQL = _star("""
SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
  CAST(coalesce(sum(CAST(f.quantity AS BIGINT) * p.product_cost), 0) AS BIGINT) AS total_cost,
  CAST(coalesce(sum(f.sales_amount), 0) - coalesce(sum(CAST(f.quantity AS BIGINT) * p.product_cost), 0) AS BIGINT)
    AS margin
FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1
""")

CATEGORY_SHARE_OF_SALES_SQL = _star("""
SELECT category, total_sales, total_sales * 100.0 / sum(total_sales) OVER () AS share_pct FROM (
  SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1) t
""")

SALES_BY_CATEGORY_SQL = _star("""
SELECT p.category, p.sub_category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1, 2
""")

PRODUCT_REPORT_SQL = _star("""
SELECT t.product_key, p.product_number, p.product_name, p.category, t.orders, t.customers, t.total_sales,
  t.total_quantity, t.first_sale, t.last_sale,
  CASE WHEN t.total_quantity <> 0 THEN CAST(t.total_sales AS DOUBLE) / t.total_quantity END AS avg_selling_price
FROM (SELECT product_key, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
        CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
        min(order_date) AS first_sale, max(order_date) AS last_sale
      FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1) t
LEFT JOIN dim_products p ON p.product_key = t.product_key
""")

PRODUCT_YEARLY_PERFORMANCE_SQL = _star("""
SELECT y.product_key, p.product_name, y.order_year, y.total_sales,
  avg(y.total_sales) OVER (PARTITION BY y.product_key) AS avg_yearly_sales,
  y.total_sales - avg(y.total_sales) OVER (PARTITION BY y.product_key) AS diff_from_avg,
  prev.total_sales AS prev_year_sales, y.total_sales - prev.total_sales AS yoy_change
FROM (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
      FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
      FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) prev
  ON prev.product_key = y.product_key AND prev.order_year = y.order_year - 1
LEFT JOIN dim_products p ON p.product_key = y.product_key
""")

ORDER_TOTALS_SQL = _silver("""
SELECT sls_ord_num AS order_number, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, count(DISTINCT sls_prd_key) AS products,
  min(sls_order_dt) AS order_date
FROM ss GROUP BY 1
""")

PRODUCT_COST_CHANGES_SQL = """
SELECT prd_id, prd_key, prd_start_dt, previous_cost, cost, cost - previous_cost AS cost_change FROM (
  SELECT prd_id, substr(prd_key, 7) AS prd_key, CAST(prd_start_dt AS DATE) AS prd_start_dt,
    lag(coalesce(prd_cost, 0)) OVER w AS previous_cost, coalesce(prd_cost, 0) AS cost, row_number() OVER w AS n
  FROM crm_prd_info
  WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
) t WHERE n > 1
"""

FACT_SALES_AS_OF_VERSION_SQL = _silver("""
SELECT ss.sls_ord_num AS order_number, ss.sls_prd_key AS product_number, ss.sls_order_dt AS order_date,
  ss.sls_sales AS sales_amount, ss.sls_quantity AS quantity, ss.sls_price AS price, sp.prd_id AS product_id,
  sp.cat_id, sp.prd_cost AS product_cost, sp.prd_line AS product_line
FROM ss LEFT JOIN sp ON upper(rtrim(sp.prd_key, ' ')) = upper(rtrim(ss.sls_prd_key, ' '))
  AND sp.prd_start_dt <= ss.sls_order_dt AND (sp.prd_end_dt IS NULL OR sp.prd_end_dt >= ss.sls_order_dt)
""")

SALES_BY_WEEKDAY_SQL = _star("""
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday, count(*) AS lines,
  CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT order_number) AS orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

REPEAT_PURCHASE_RATE_SQL = _star("""
, d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_key, min(order_date) AS first_order FROM d GROUP BY 1),
n AS (SELECT d.customer_key, min(d.order_date) AS next_order FROM d JOIN f USING (customer_key)
      WHERE d.order_date > f.first_order GROUP BY 1)
SELECT CAST(year(f.first_order) AS INTEGER) AS cohort_year, count(*) AS customers,
  count(*) FILTER (WHERE n.next_order <= f.first_order + INTERVAL 12 MONTH) AS repeat_customers,
  count(*) FILTER (WHERE n.next_order <= f.first_order + INTERVAL 12 MONTH) / count(*) AS repeat_rate
FROM f LEFT JOIN n USING (customer_key) GROUP BY 1
""")

PARETO_CUSTOMERS_SQL = _star("""
SELECT rank, customer_key, total_sales, cumulative_sales, CASE WHEN whole > 0 THEN 100.0 * cumulative_sales / whole END AS cumulative_pct,
  CASE WHEN whole > 0 THEN min(rank) FILTER (WHERE cumulative_sales * 5 >= whole * 4) OVER () END AS customers_for_80_pct
FROM (SELECT *, row_number() OVER w AS rank, CAST(sum(total_sales) OVER w AS BIGINT) AS cumulative_sales, sum(total_sales) OVER () AS whole
  FROM (SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales FROM fact_sales
    WHERE customer_key IS NOT NULL GROUP BY 1) t
  WINDOW w AS (ORDER BY total_sales DESC, customer_key)) r
""")

SALES_CUBE_SQL = _star("""
SELECT year(f.order_date) AS order_year, c.country, p.category, grouping(year(f.order_date)) = 1 AS all_years,
  grouping(c.country) = 1 AS all_countries, grouping(p.category) = 1 AS all_categories, count(*) AS lines,
  CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(DISTINCT order_number) AS orders, count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY CUBE (year(f.order_date), c.country, p.category)
""")

SALES_RECONCILIATION_SQL = f"""
WITH silver AS ({SILVER_SALES_SQL.replace("FROM crm_sales_details", ", raw FROM (SELECT *, sls_sales AS raw FROM crm_sales_details) d")}),
fact AS ({FACT_SALES_SQL}), numbered AS (SELECT sls_order_dt, raw AS bronze, sls_sales AS silver FROM silver),
months AS (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, count(*) AS n, coalesce(sum(bronze), 0) AS b, coalesce(sum(silver), 0) AS s,
  count(*) FILTER (WHERE bronze IS DISTINCT FROM silver) AS r FROM numbered GROUP BY 1),
golds AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS n, coalesce(sum(sales_amount), 0) AS g FROM fact GROUP BY 1)
SELECT months.m AS order_month, months.n AS source_lines, golds.n AS gold_lines, CAST(b AS BIGINT) AS bronze_sales, CAST(s AS BIGINT) AS silver_sales,
  CAST(g AS BIGINT) AS gold_sales, r AS repaired_lines, golds.n - months.n AS fanout_lines, CAST(s - b AS BIGINT) AS repair_effect,
  CAST(g - s AS BIGINT) AS fanout_effect
FROM months JOIN golds ON months.m IS NOT DISTINCT FROM golds.m
"""
