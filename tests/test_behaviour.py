"""Customer behaviour against plain versions."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from starmart import jobs
from starmart.plans import behaviour
from starmart.schemas import SILVER_DDL
from starmart.warehouse import Warehouse

from .conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_customers_of_every_period(spark, dataset):
    folder, buyers = data_dir(dataset), defaultdict(set)
    for r in Warehouse(spark, folder).fact.where("order_date IS NOT NULL AND customer_key IS NOT NULL").select("order_date", "customer_key").collect():
        buyers[r.order_date.replace(day=1)].add(r.customer_key)
    got = {(r.from_month, r.to_month): r.approx_customers for r in jobs.customers_in_any_period(spark, folder).collect()}
    months = sorted(buyers)
    assert len(got) == len(months) * (len(months) + 1) // 2
    for n, start in enumerate(months):
        seen = set()
        for end in months[n:]:
            seen |= buyers[end]
            assert abs(got[start, end] - len(seen)) <= 0.05 * len(seen)


def cost(values, cuts):
    n, ends = len(values), [0, *cuts, len(values)]
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    runs = [values[a:b] for a, b in zip(ends, ends[1:])]
    return sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + len(cuts) * math.log(n) * sum(steps) / max(1, len(steps))


def test_runs_are_the_best_of_all_ways_to_cut():
    pick = random.Random(2)
    for n in range(1, 10):
        for _ in range(8):
            level = pick.choice([3, 40])
            values = [pick.randint(0, 5) + level * (k > n // 2) for k in range(n)]
            cuts = [a for a, _ in behaviour.best_runs(values)][1:]
            every = [c for size in range(n) for c in combinations(range(1, n), size)]
            assert cost(values, cuts) <= min(cost(values, c) for c in every) + 1e-9
    assert behaviour.best_runs([7] * 5) == [(0, 5)]
    assert behaviour.best_runs([0] * 12 + [90] * 3 + [0] * 12) == [(0, 12), (12, 15), (15, 27)]


def test_purchase_sequences(spark):
    pick, sales, histories = random.Random(4), [], defaultdict(lambda: defaultdict(set))
    for customer in range(40):
        for _ in range(pick.randint(1, 7)):
            day, product = pick.randint(1, 5), pick.choice("abcd")
            sales.append(("SO", product.upper() + "  " if day % 2 else product, f" {customer}", dt.date(2024, 1, day), None, None, 1, 1, 1, None))
            histories[customer][day].add(product.upper())
    sales += [("SO", "a", None, dt.date(2024, 1, 1), None, None, 1, 1, 1, None), ("SO", None, "1", dt.date(2024, 1, 1), None, None, 1, 1, 1, None)]

    def follows(days, products):
        at = 0
        for p in products:
            at = next((d for d in sorted(days) if d > at and p in days[d]), None)
            if at is None:
                return False
        return True

    supports, level = {}, [(p,) for p in "ABCD"]
    while level:
        kept = {s: n for s in level if (n := sum(follows(days, s) for days in histories.values())) >= 6}
        supports |= kept
        level = [(*s, p) for s in kept for p in "ABCD"]
    got = behaviour.purchase_sequences(spark.createDataFrame(sales * 2, SILVER_DDL["crm_sales_details"]), min_customers=6).collect()
    assert {tuple(r.products): (r.length, r.support) for r in got} == {s: (len(s), n) for s, n in supports.items() if len(s) > 1}
    assert all(r.confidence == pytest.approx(r.support / supports[tuple(r.products[:-1])]) for r in got)
    assert behaviour.purchase_sequences(spark.createDataFrame([], SILVER_DDL["crm_sales_details"])).count() == 0
