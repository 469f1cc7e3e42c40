"""Shortage analysis on a hand-made planning day (the worked example of the design notes).

Four products at sites A and B, five BOM lines, after-sales stock for P1,
stock on two snapshot dates (only the latest counts) and two substitutes.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bomwise.operators import shortage as S
from bomwise.operators.planning import plan_shortage

D = dt.date
LATEST, OLDER = D(2024, 12, 8), D(2024, 12, 1)


@pytest.fixture()
def day(table):
    products = table("product_master", [
        ("P1", "MOUNT", "SEDAN", "C1", "A", None), ("P2", "PAD", "SUV", "C2", "B", None),
        ("P3", "HOSE", None, "C1", "A", None), ("P4", "CLIP", "SUV", "C1", "A", None)])
    bom = table("bom_master", [("P1", "M1", 1.0, None), ("P1", "M2", 4.0, None), ("P2", "M2", 2.0, None),
                               ("P2", "M3", 0.5, None), ("P4", "M1", 2.0, None)])
    as_inv = table("as_inventory_master", [("P1", "WH_A", LATEST, 35), ("P1", "WH_B", LATEST, 15)])
    inventory = table("inventory_master", [
        ("M1", "A", LATEST, 50), ("M1", "B", LATEST, 500), ("M2", "A", LATEST, 200), ("M2", "B", LATEST, 100),
        ("S1", "B", LATEST, 7), ("M3", "B", OLDER, 999)])
    subs = table("substitute_master", [(1, "M1", None, "S1", None, "washer", None),
                                       (2, "M1", None, "S2", None, None, None)])
    orders = table("as_order", [
        ("O1", "P1", 100, 20, D(2024, 12, 1), "N", "OPEN", None),
        ("O2", "P1", 30, 0, D(2024, 12, 1), "Y", "URGENT", None),
        ("O3", "P1", 10, 15, D(2024, 12, 3), "N", "OPEN", None),
        ("O4", "P2", 50, 10, D(2024, 12, 5), "Y", "URGENT", None),
        ("O5", "P3", 5, 0, D(2024, 12, 6), None, "OPEN", None),
        ("O6", "P2", 9, 9, D(2024, 11, 1), "N", "CLOSED", D(2024, 11, 2))])
    return plan_shortage(orders, products, as_inv, bom, inventory, subs)


def test_allocation_is_fifo_with_urgent_first_within_a_day(day):
    got = {r.order_key: (r.remaining_qty, r.deducted_qty, r.net_qty, r.urgent_flag)
           for r in day.allocated.collect()}
    assert got == {"O1": (80, 20, 60, "N"), "O2": (30, 30, 0, "Y"), "O3": (0, 0, 0, "N"),
                   "O4": (40, 0, 40, "Y"), "O5": (5, 0, 5, "N")}


def test_component_shortage_uses_same_site_stock_of_latest_snapshot(day):
    got = {(r.pkid, r.plant_site): (r.required_qty, r.stock_qty, r.shortage_qty, r.is_short, r.is_urgent)
           for r in day.shortage.collect()}
    assert got == {
        ("M1", "A"): (Decimal("60"), 50, Decimal("10"), True, False),
        ("M2", "A"): (Decimal("240"), 200, Decimal("40"), True, True),
        ("M2", "B"): (Decimal("80"), 100, Decimal("0"), False, True),
        ("M3", "B"): (Decimal("20"), 0, Decimal("20"), True, True),
    }


def test_r1_keeps_null_car_type_and_marks_missing_bom(day):
    rows = {(r.urgent_flag, r.pn, r.order_status): r for r in day.r1().collect()}
    assert set(rows) == {("N", "P1", "OPEN"), ("N", "P3", "OPEN"), ("Y", "P1", "URGENT"), ("Y", "P2", "URGENT")}
    p1 = rows[("N", "P1", "OPEN")]
    assert (p1.total_order_qty, p1.total_delivered_qty, p1.net_remaining_qty) == (110, 35, 60)
    assert (p1.short_pkid_count, p1.short_pkids) == (2, "M1, M2")
    p3 = rows[("N", "P3", "OPEN")]
    assert p3.car_type is None and p3.short_pkid_count is None and p3.short_pkids is None
    covered = rows[("Y", "P1", "URGENT")]
    assert (covered.net_remaining_qty, covered.short_pkid_count, covered.short_pkids) == (0, 0, "")
    assert (rows[("Y", "P2", "URGENT")].short_pkids) == "M3"


def test_r2_lists_short_components_with_substitutes(day):
    rows = {r.pkid: r for r in day.r2().collect()}
    assert set(rows) == {"M1", "M2", "M3"}
    m1 = rows["M1"]
    assert (m1.is_urgent, m1.shortage_sites, m1.total_required, m1.total_stock, m1.total_shortage) == (
        False, "A", Decimal("60"), 550, Decimal("10"))
    assert (m1.req_A, m1.req_B, m1.stock_A, m1.stock_B) == (Decimal("60"), Decimal("0"), 50, 500)
    assert (m1.substitutes, m1.substitute_descriptions, m1.substitute_stock) == ("S1, S2", "washer", "B: 7 | 재고 없음")
    assert rows["M2"].is_urgent and rows["M2"].substitutes is None
    assert (rows["M3"].total_stock, rows["M3"].shortage_sites) == (0, "B")


def test_r3_minimum_over_components_with_exact_division(day):
    got = {r.pn: (r.producible_qty, r.limiting_pkid, r.component_status, r.rank) for r in day.r3().collect()}
    assert got == {"P1": (50, "M1", "M1: 50/1.0 | M2: 200/4.0", 1), "P4": (25, "M1", "M1: 50/2.0", 2)}


def test_r3_stock_seven_over_seven_hundredths_is_one_hundred(table):
    products = S.normalize_products(table("product_master", [("P9", "X", None, "C", "A", None)]))
    bom = S.normalize_bom(table("bom_master", [("P9", "M9", 0.07, None)]))
    snap = S.latest_snapshot(table("inventory_master", [("M9", "A", LATEST, 7)]))
    (row,) = S.producible_report(products, bom, snap).collect()
    assert (row.producible_qty, row.component_status) == (100, "M9: 7/0.07")


def test_allocation_law_deducted_equals_min_of_stock_and_remaining(day):
    from pyspark.sql import functions as F
    per_pn = day.allocated.groupBy("pn").agg(F.sum("deducted_qty").alias("d"), F.sum("remaining_qty").alias("r"),
                                             F.max("as_total").alias("s")).collect()
    for r in per_pn:
        assert r.d == min(max(r.s, 0), r.r)


def test_empty_scope_gives_empty_reports_with_full_columns(table):
    empty_orders = table("as_order", [])
    products = table("product_master", [("P1", "MOUNT", "SEDAN", "C1", "A", None)])
    bom = table("bom_master", [("P1", "M1", 1.0, None)])
    run = plan_shortage(empty_orders, products, table("as_inventory_master", []), bom,
                        table("inventory_master", [("M1", "A", LATEST, 5)]), table("substitute_master", []))
    assert run.r1().count() == 0 and run.r2().count() == 0 and run.shortage.count() == 0
    assert "short_pkids" in run.r1().columns and "substitute_stock" in run.r2().columns


def test_normalised_keys_join_across_case_and_unicode_space(table):
    # Keys typed by hand: a tab, an ideographic space (U+3000) and lower case.
    products = table("product_master", [("\tp1　", "MOUNT", "SEDAN", "C1", " a ", None)])
    orders = table("as_order", [("O1", " P1", 10, 0, D(2024, 12, 1), "N", "open", None)])
    bom = table("bom_master", [("P1 ", "m1", 1.0, None)])
    inventory = table("inventory_master", [("M1 ", "A", LATEST, 4)])
    run = plan_shortage(orders, products, table("as_inventory_master", []), bom, inventory)
    (row,) = run.shortage.collect()
    assert (row.pkid, row.plant_site, row.required_qty, row.stock_qty) == ("M1", "A", Decimal("10"), 4)


def test_customer_scope_is_exact(table, day):
    orders = day.scope
    products = table("product_master", [("P1", "MOUNT", "SEDAN", "C1", "A", None),
                                        ("P2", "PAD", "SUV", "c1", "B", None)])
    run = plan_shortage(orders, products, table("as_inventory_master", []),
                        table("bom_master", [("P1", "M1", 1.0, None), ("P2", "M2", 1.0, None)]),
                        table("inventory_master", [("M1", "A", LATEST, 1)]), customers=["C1"])
    assert {r.pkid for r in run.shortage.collect()} == {"M1"}
    none = plan_shortage(orders, products, table("as_inventory_master", []),
                         table("bom_master", [("P1", "M1", 1.0, None)]),
                         table("inventory_master", [("M1", "A", LATEST, 1)]), customers=[])
    assert none.shortage.count() == 0
