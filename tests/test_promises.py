"""Order promises, ready dates and substitute cover against plain loops and their laws, on random made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bomwise.operators import promises as P
from bomwise.operators import shortage as S
from bomwise.operators import stock_plans as SP
from bomwise.plans import promise_jobs, shortage_jobs, upload_jobs

D0 = dt.date(2024, 12, 17)
ALLOCATED = "order_key string, plant_site string, pn string, order_date date, urgency int, net_qty bigint"
BOM = "parent_pn string, child_pkid string, bom_qty decimal(18,6)"
STOCK = "pkid string, plant_site string, pkid_qty bigint"


def _random_case(seed):
    rng = random.Random(seed)
    site_of = {f"P{i}": rng.choice("AB") for i in range(8)}
    # C0 is in nearly every BOM; P7 has none.
    bom = [(f"P{i}", f"C{c}", Decimal(rng.choice(["1", "0.5", "0.07", "3"]))) for i in range(7) for c in {0, rng.randrange(6), rng.randrange(6)}]
    bom.append(bom[0])
    orders = []
    for i in range(250):
        pn = "P0" if rng.random() < 0.4 else f"P{rng.randrange(8)}"
        orders.append((f"K{i % 240:03d}", site_of[pn], pn, D0 - dt.timedelta(days=rng.randrange(12)), rng.randrange(3), rng.choice([0, 1, 5, 20])))
    stock = [(f"C{c}", site, rng.choice([0, 40, 300, 5000])) for c in range(6) for site in "AB" if rng.random() < 0.9]
    purchases = [(f" c{rng.randrange(6)}\t", rng.choice([None, -5, 50, 400, 900]), rng.choice([None, D0 + dt.timedelta(days=rng.randrange(-3, 60))]),
                  rng.choice(["In-Transit", "Arrived", None])) for _ in range(60)]
    return orders, bom, stock, purchases


def _plain_plan(orders, bom, stock, purchases):
    """The outcome and ready date of every order, taking orders one at a time."""
    merged = {}
    for key, site, pn, day, urgency, net in orders:
        o = merged.setdefault((key, site), {"rank": (day, urgency), "pn": pn, "net": 0, "needs": defaultdict(Decimal)})
        o["rank"], o["pn"], o["net"] = min(o["rank"], (day, urgency)), min(o["pn"], pn), o["net"] + net
        for parent, child, qty in bom:
            if parent == pn and net > 0:
                o["needs"][child] += net * qty
    left = defaultdict(Decimal, {(pkid, site): Decimal(qty) for pkid, site, qty in stock})
    supply = defaultdict(list)
    for pkid, qty, eta, status in purchases:
        if qty and qty > 0 and eta and eta >= D0 and status != "Arrived":
            supply[pkid.strip().upper()].append((eta, qty))
    asked, plan, dates = defaultdict(Decimal), {}, {}
    for (key, site), o in sorted(merged.items(), key=lambda item: (item[1]["rank"], item[0])):
        met = []
        for child, need in o["needs"].items():
            left[child, site] -= need
            if left[child, site] < 0:
                asked[child] += min(need, -left[child, site])
                met.append(min((eta for eta, _ in supply[child] if sum(q for e, q in supply[child] if e <= eta) >= asked[child]), default=None))
        outcome = "in stock" if not o["net"] else "no bom" if not o["needs"] else "waiting" if met else "buildable"
        plan[key, site] = (o["pn"], o["net"], len(met), outcome)
        if met:
            dates[key, site] = (None if None in met else max(met), met.count(None))
    return plan, dates


@pytest.mark.parametrize("seed", [1, 2])
def test_promises_and_ready_dates_equal_plain_loop(spark, seed):
    orders, bom, stock, purchases = _random_case(seed)
    lines = spark.createDataFrame(bom, BOM)
    ranked = P.ranked_orders(spark.createDataFrame(orders, ALLOCATED).repartition(5), lines)
    missing = P.missing_components(P.contested_needs(ranked, lines, spark.createDataFrame(stock, STOCK)))
    plan, dates = _plain_plan(orders, bom, stock, purchases)
    assert {(r[0], r[1]): tuple(r[2:]) for r in P.promise_plan(ranked, missing).collect()} == plan
    supply = P.expected_supply(spark.createDataFrame(purchases, "pkid string, order_qty bigint, eta date, status string"), D0, 3)
    found = P.ready_dates(ranked, missing, supply).collect()
    assert {(r.order_key, r.plant_site): (r.ready_date, r.unmet_components) for r in found} == dates


def test_orders_of_one_product_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "NEEDS_A_TASK", 500)
    allocated = spark.createDataFrame([(f"K{i:04d}", "A", "P0", D0, 1, 1) for i in range(2000)], ALLOCATED)
    lines = spark.createDataFrame([("P0", f"C{c}", Decimal(1)) for c in range(2)], BOM)
    orders = P.ranked_orders(allocated, lines)
    stock = spark.createDataFrame([("C0", "A", 10), ("C1", "A", 5000)], STOCK)
    needs = P.order_needs(orders, P.contested_components(orders, lines, stock))
    made = [r["count"] for r in needs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(made) == 2000 and max(made) <= 1500
    missing = P.missing_components(P.contested_needs(orders, lines, stock))
    assert {r.order_key for r in missing.collect()} == {f"K{i:04d}" for i in range(10, 2000)}


def test_needs_for_one_component_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "NEEDS_A_TASK", 500)
    allocated = spark.createDataFrame([(f"K{i:04d}", "A", "P0", D0, 1, 1) for i in range(4000)], ALLOCATED)
    lines = spark.createDataFrame([("P0", "C0", Decimal(1))], BOM)
    needs = P.contested_needs(P.ranked_orders(allocated, lines), lines, spark.createDataFrame([("C0", "A", 10)], STOCK))
    held = [r["count"] for r in needs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 4000 and max(held) <= 2000
    assert needs.where("earlier <> CAST(substr(order_key, 2) AS INT)").count() == 0


def test_ready_dates_of_spread_products_equal_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(P, "NEEDS_A_TASK", 40)
    test_promises_and_ready_dates_equal_plain_loop(spark, 3)


def test_no_orders(spark):
    lines = spark.createDataFrame([], BOM)
    ranked = P.ranked_orders(spark.createDataFrame([], ALLOCATED), lines)
    missing = P.missing_components(P.contested_needs(ranked, lines, spark.createDataFrame([], STOCK)))
    assert P.promise_plan(ranked, missing).collect() == []


def test_substitutes_cover_all_they_can_urgent_first(spark):
    rng = random.Random(4)
    short = [(f"C{i}", s, Decimal(rng.randint(0, 60)), rng.random() < 0.4) for i in range(25) for s in "AB"]
    free = [(f"C{i}", s, Decimal(rng.randint(1, 50))) for i in range(20, 45) for s in "AB" if rng.random() < 0.8]
    pairs = {(f"C{rng.randrange(25)}", f"C{rng.randrange(20, 45)}") for _ in range(60)} | {("C1", "C1")} | {(f"C{i}", "C44") for i in range(15)}
    rows = [*pairs, *((a.lower(), f" {b}") for a, b in list(pairs)[:5])]
    used = SP.cover_by_substitutes(spark.createDataFrame(short, "pkid string, plant_site string, shortage_qty decimal(38,6), is_urgent boolean"),
                                   spark.createDataFrame(free, "pkid string, plant_site string, free decimal(38,6)"),
                                   spark.createDataFrame(rows, "child_pkid string, substitute_pkid string")).collect()
    assert used and len({r[:3] for r in used}) == len(used) and all(r.use_qty > 0 and (r.pkid, r.substitute_pkid) in pairs for r in used)
    lacking = {(p, s): q for p, s, q, _ in short}
    left = {(p, s): q for p, s, q in free}
    for r in used:
        lacking[r.pkid, r.plant_site] -= r.use_qty
        left[r.substitute_pkid, r.plant_site] -= r.use_qty
    assert min(lacking.values()) >= 0 and min(left.values()) >= 0
    urgent = {(p, s) for p, s, _, u in short if u}
    for pkid, site in (key for key, qty in lacking.items() if qty > 0):
        own = {b for a, b in pairs if a == pkid != b}
        assert not any(left.get((b, site), 0) for b in own)
        if (pkid, site) in urgent:
            assert all((r.pkid, site) in urgent for r in used if r.plant_site == site and r.substitute_pkid in own)


def test_shortage_changes_add_up(spark, small_dir):
    changes = promise_jobs.shortage_change_report(spark, small_dir).collect()
    assert changes and all(r.shortage_before != r.shortage_after for r in changes)
    before = shortage_jobs.component_site_shortage(spark, small_dir).agg({"shortage_qty": "sum"}).first()[0]
    known = {(r.pkid, r.plant_site): r.shortage_qty for r in shortage_jobs.component_site_shortage(spark, small_dir).collect()}
    assert all(known.get((r.pkid, r.plant_site), 0) == r.shortage_before for r in changes)
    after = upload_jobs.daily_planning_run(spark, small_dir).agg({"shortage_qty": "sum"}).first()[0]
    assert sum(r.shortage_after - r.shortage_before for r in changes) == after - before


def test_only_products_with_stock_are_put_in_order(spark):
    demand = spark.createDataFrame([("A", "K1", 5, None), ("B", "K2", 7, "Y")], "pn string, order_key string, remaining_qty bigint, urgent_flag string")
    demand = demand.selectExpr("*", "DATE'2024-12-01' AS order_date", "'S' AS plant_site", "'C' AS customer", "'N' AS part_name", "'T' AS car_type")
    totals = spark.createDataFrame([("A", 3), ("B", -2)], "pn string, as_total bigint")
    rows = {r.pn: (r.as_total, r.deducted_qty, r.net_qty, r.urgent_flag) for r in S.allocate_fifo(demand, totals).collect()}
    assert rows == {"A": (3, 3, 2, "N"), "B": (-2, 0, 7, "Y")}
