"""Searches, listings, audits and the BOM explosion on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from bomwise.operators import audit as A
from bomwise.operators import search as Q
from bomwise.operators import shortage as S
from bomwise.operators.validate import error_report
from bomwise.plans.upload_jobs import read_history, upsert_history

D = dt.date


@pytest.fixture()
def products(table):
    return table("product_master", [("P1", "Fan_A", None, "Acme", "VARDA", None), (" p2", "Pump", "X1", "Bolt", "KELTO", None),
                                    ("PN", "PART_NAME", None, "CUSTOMER", "SITE", None)])


@pytest.fixture()
def bom(table):
    return table("bom_master", [("P1", "M1", 2.0, None), ("P1", "M2", 0.5, None), ("P9", "M1", -1.0, None)])


def test_product_search_is_a_case_sensitive_pattern(products):
    found = lambda term: sorted(r.pn for r in Q.search_products(products, term).collect())
    assert found("Fan") == ["P1"] and found("fan") == [] and found("F_n") == ["P1"] and found("KEL") == [" p2"]
    assert len(found(None)) == len(found("")) == 3


def test_bom_and_substitute_searches_list_the_first_rows_without_a_term(spark, bom):
    assert [r.child_pkid for r in Q.search_bom(bom, None, cap=2).collect()] == ["M1", "M2"]
    assert [r.parent_pn for r in Q.search_bom(bom, "9").collect()] == ["P9"]
    subs = spark.createDataFrame([(3, "M1", "S3"), (1, "M2", "S1"), (2, None, "M1")], "sub_id int, child_pkid string, substitute_pkid string")
    assert [r.sub_id for r in Q.search_substitutes(subs, "", cap=2).collect()] == [1, 2]
    assert sorted(r.sub_id for r in Q.search_substitutes(subs, "M1").collect()) == [2, 3]


def test_lookup_gives_each_row_once(spark, products):
    keys = spark.createDataFrame([("P1",), ("P1",), ("P7",), (None,)], "pn string")
    assert [r.pn for r in Q.lookup(products, keys, ["pn"]).collect()] == ["P1"]


def test_filter_options_number_each_list_from_one(table, products):
    stock = table("inventory_master", [("M1", site, D(2024, 12, 1), 1) for site in ("varda ", "VARDA", "ALTO", None)])
    found = {(r.kind, r.value): r.pos for r in Q.filter_options(products, stock).collect()}
    assert found == {("customer", "Acme"): 1, ("customer", "Bolt"): 2, ("customer", "CUSTOMER"): 3, ("site", "ALTO"): 1, ("site", "VARDA"): 2}


def test_products_without_bom_compare_normalised_keys(products, table):
    bom = table("bom_master", [("P2 ", "M1", 1.0, None)])
    found = lambda **scope: sorted(r.pn for r in Q.products_without_bom(products, bom, **scope).collect())
    assert found() == ["P1", "PN"] and found(customers=["Acme"]) == ["P1"] and found(sites=[]) == []


def test_explosion_multiplies_open_orders_only(spark, bom):
    orders = spark.createDataFrame([("O1", "P1", "VARDA", "Y", 3), ("O2", "P1", "VARDA", "N", 0), ("O3", "P5", "VARDA", "N", 1)],
                                   "order_key string, pn string, plant_site string, urgent_flag string, net_qty long")
    found = {(r.order_key, r.child_pkid): float(r.required_qty) for r in S.explode_bom(orders, S.normalize_bom(bom)).collect()}
    assert found == {("O1", "M1"): 6.0, ("O1", "M2"): 1.5}


def test_audit_counts_violations_per_rule(table, products, bom):
    day = D(2024, 12, 1)
    orders = table("as_order", [("O1", "P1", 0, 0, day, "N", "OPEN", None), ("O1", "p2", 5, -1, day, "N", "LOST", None),
                                ("O2", "P8", 5, 1, day, None, None, None)])
    stock = table("inventory_master", [("M1", "VARDA", day, 1), ("m1", "varda", day, -1)])
    empty = {name: table(name, []) for name in ("purchase_order", "plant_site")}
    found = A.constraint_audit({"as_order": orders, "product_master": products, "bom_master": bom, "inventory_master": stock, **empty})
    assert {(r.table_name, r.rule): r.violations for r in found.collect()} == {
        ("as_order", "unique key"): 2, ("inventory_master", "unique key"): 2, ("as_order", "order_qty > 0"): 1,
        ("as_order", "delivered_qty >= 0"): 1, ("as_order", "order_status"): 2, ("as_order", "pn reference"): 1,
        ("inventory_master", "pkid_qty >= 0"): 1, ("bom_master", "bom_qty > 0"): 1}


def test_stored_header_rows_are_found_and_purged(table, products):
    sites = table("plant_site", [("site code", None, None, None), ("VARDA", None, None, None)])
    assert sorted(tuple(r) for r in A.header_rows(products, sites).collect()) == [("plant_site", "site code"), ("product_master", "PN")]
    left = A.purge_header_rows(products, sites)
    assert [left[0].count(), left[1].count()] == [2, 1]


def test_error_report_names_the_table_of_each_line(spark):
    bad = spark.createDataFrame([("f.csv", 3, "missing value", "x")], "file_name string, line_no long, reason string, more string")
    found = error_report({"bom_upload": bad, "order_upload": bad}).collect()
    assert sorted(tuple(r) for r in found) == [("bom_upload", "f.csv", 3, "missing value"), ("order_upload", "f.csv", 3, "missing value")]
