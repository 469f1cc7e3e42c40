"""FIFO allocation against a brute-force walk over randomly generated orders.

The generated days include one hot product holding most orders, ties on the
order date, every kind of urgency flag (Y, N, NULL, other text), orders
already over-delivered, and products with zero or negative after-sales stock.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bomwise.operators import shortage as S

D0 = dt.date(2024, 11, 1)


def _brute_force(orders, stock):
    """Walk each product's orders in FIFO order, deducting stock as it goes."""
    rank = {"Y": 0, "N": 1}
    out = {}
    for pn in {o[1] for o in orders}:
        mine = sorted((o for o in orders if o[1] == pn),
                      key=lambda o: (o[4], rank.get(o[5], 2), o[0]))
        total = stock.get(pn, 0)
        earlier = 0
        for key, _, qty, dlv, _, _ in mine:
            remaining = max(qty - dlv, 0)
            deducted = 0 if total <= 0 else min(remaining, max(0, total - earlier))
            out[key] = (remaining, deducted, remaining - deducted)
            earlier += remaining
    return out


@pytest.mark.parametrize("seed,days", [(1, 9), (2, 9), (3, 1)])
def test_allocation_equals_brute_force(table, seed, days):
    rng = random.Random(seed)
    pns = ["HOT"] + [f"P{i}" for i in range(6)]
    orders = []
    for i in range(300):
        pn = "HOT" if rng.random() < 0.6 else rng.choice(pns[1:])
        qty = rng.randint(1, 50)
        dlv = rng.randint(0, 60)
        day = D0 + dt.timedelta(days=rng.randrange(days))
        flag = rng.choice(["Y", "N", None, "y", " Y"])
        orders.append((f"K{rng.randint(0, 10**6):07d}-{i}", pn, qty, dlv, day, flag))
    stock = {pn: rng.randint(-20, 2000) for pn in pns if rng.random() < 0.8}
    order_df = table("as_order", [(k, pn, q, d, day, f, "OPEN", None) for k, pn, q, d, day, f in orders])
    products = table("product_master", [(pn, "NAME", None, "C", "A", None) for pn in pns])
    as_inv = table("as_inventory_master", [(pn, "WH", D0, q) for pn, q in stock.items()])
    demand = S.open_demand(S.select_scope(order_df, ["OPEN"]), S.normalize_products(products))
    allocated = S.allocate_fifo(demand.repartition(7), S.as_stock_totals(as_inv))
    got = {r.order_key: (r.remaining_qty, r.deducted_qty, r.net_qty) for r in allocated.collect()}
    assert got == _brute_force(orders, stock)


def test_a_busy_day_of_one_product_spreads_over_tasks(spark):
    rows = spark.range(4000).selectExpr("'HOT' AS pn", "DATE'2024-11-01' AS day", "id AS k", "1L AS qty")
    ranged = S.running_total_before(rows, ["pn"], ["day", "k"], "qty", "before")
    assert ranged.where("before <> k").count() == 0
    plan = ranged._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(_range" in plan and "windowspecdefinition(pn" in plan
