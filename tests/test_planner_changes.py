"""Typed changes of the stored tables: edits, deletes in order, and loads that accept some lines and refuse others."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bomwise.operators.changes import (delete_outcomes, edit_bom_quantities, edit_substitutes, insert_bom_lines, insert_orders, insert_products,
                                       insert_substitutes)
from bomwise.operators.loads import load_products, load_substitutes
from bomwise.operators.purchases import patch_purchase_orders
from bomwise.plans import change_jobs
from bomwise.sources.sinks import export_csv, read_csv_export

D = dt.date(2024, 12, 17)


def test_last_accepted_quantity_of_a_pair_counts(spark, table):
    bom = table("bom_master", [("P1", "M1", 1.0, D), ("P1", "M2", 2.0, D)])
    edits = spark.createDataFrame([(1, " p1", "m1", 5.0), (2, "P1", "M1", 6.0), (3, "P1", "M1", float("nan")), (4, "P1", "M1", -1.0),
                                   (5, "P9", "M9", 3.0), (6, "P1", "M2", None)], "change_no long, parent_pn string, child_pkid string, bom_qty double")
    assert {r.child_pkid: r.bom_qty for r in edit_bom_quantities(bom, edits).collect()} == {"M1": 6.0, "M2": 2.0}


def test_substitute_edit_replaces_all_fields(spark, table):
    stored = table("substitute_master", [(1, "A", "B", "an", "bn", "text", D), (2, "C", "D", "cn", "dn", "text", D)])
    edits = spark.createDataFrame([(1, 1, "X", None, "Y", "yn", None), (2, 2, " ", "n", "Y", "n", "n")],
                                  "change_no long, sub_id long, child_pkid string, child_pkid_name string, substitute_pkid string, "
                                  "substitute_pkid_name string, description string")
    found = {r.sub_id: r for r in edit_substitutes(stored, edits).collect()}
    assert (found[1].child_pkid, found[1].child_pkid_name, found[1].substitute_pkid_name, found[1].description) == ("X", None, "yn", None)
    assert found[2].child_pkid == "C" and found[2].description == "text"


def test_deletes_apply_in_order(spark, table):
    tables = {
        "product_master": table("product_master", [("P1", "N", None, "C", "A", None), ("p2 ", "N", None, "C", "A", None)]),
        "bom_master": table("bom_master", [("P1", "M1", 1.0, D)]),
        "substitute_master": table("substitute_master", [(7, "A", "B", "a", "b", None, D)]),
        "plant_site": table("plant_site", [("PELIN", None, None, None)]),
        "as_order": table("as_order", [("K1", "P1", 1, 0, D, None, "OPEN", None), ("K2", "P1", 1, 0, D, None, "CLOSED", None)]),
    }
    rows = [(1, "product_master", "P1"), (2, "as_order", "k1"), (3, "product_master", "P1"), (4, "as_order", "K2"), (5, "product_master", "p1"),
            (6, "product_master", "P1"), (7, "product_master", "P2"), (8, "plant_site", "pelin"), (9, "plant_site", "PELIN"), (10, "other", "P1"),
            (11, None, None), (12, "bom_master", "P1"), (13, "as_order", None)]
    requests = spark.createDataFrame(rows, "change_no long, table_name string, k string").select(
        "change_no", "table_name", F.col("k").alias("pn"), F.col("k").alias("parent_pn"), F.lit("m1").alias("child_pkid"),
        F.lit(None).cast("long").alias("sub_id"), F.col("k").alias("site_code"), F.col("k").alias("order_key"))
    found = {r.change_no: r.outcome for r in delete_outcomes(requests, tables).collect()}
    assert found == {1: "refused", 2: "deleted", 3: "refused", 4: "deleted", 5: "deleted", 6: "not found", 7: "deleted", 8: "not found",
                     9: "deleted", 10: "not found", 11: "not found", 12: "deleted", 13: "not found"}


CHANGES = ("change_no long, table_name string, pn string, part_name string, car_type string, customer string, plant_site string, parent_pn string, "
           "child_pkid string, bom_qty double, substitute_pkid string, child_pkid_name string, substitute_pkid_name string, description string, "
           "order_key string, order_qty long, delivered_qty long, order_date date, urgent boolean")


@pytest.fixture(scope="module")
def entries(spark):
    """Made-up entries of a planner, given as (change_no, {column: value})."""
    names = [column.split()[0] for column in CHANGES.split(", ")]

    def make(*rows):
        return spark.createDataFrame([tuple({"change_no": number, **row}.get(name) for name in names) for number, row in rows], CHANGES)
    return make


def _found(checked):
    return {r.change_no: r.outcome for r in checked.collect()}


def test_inserts_depend_on_earlier_ones(entries, table):
    stored = table("product_master", [("p1 ", "N", None, "C", "A", None)])
    product = {"part_name": "pad", "customer": "c", "plant_site": "a"}
    new = insert_products(entries((2, {"pn": "P2", **product}), (3, {"pn": " p2", **product}), (4, {"pn": "P1", **product}), (5, {"pn": "P3"}),
                                  (6, {"pn": "P4", **product, "plant_site": "X"})), stored, table("plant_site", [("A", None, None, None)]), D)
    assert _found(new) == {2: "inserted", 3: "already stored", 4: "already stored", 5: "missing value", 6: "unknown site"}

    line = {"parent_pn": "p2", "child_pkid": "m1", "bom_qty": 0.5}
    bom = insert_bom_lines(entries((1, line), (3, line), (4, line), (5, {**line, "bom_qty": 0.0}), (6, {**line, "bom_qty": float("nan")}),
                                   (7, {**line, "bom_qty": None}), (8, {**line, "parent_pn": "P1"}), (9, {**line, "parent_pn": "P4"})),
                           table("bom_master", [("P1", "M1 ", 1.0, None)]), stored, new, D)
    assert _found(bom) == {1: "unknown product", 3: "inserted", 4: "already stored", 5: "bad quantity", 6: "bad quantity", 7: "missing value",
                           8: "already stored", 9: "unknown product"}

    order = {"order_key": "k1", "pn": "P2", "order_qty": 3, "order_date": D}
    orders = insert_orders(entries((1, order), (3, {**order, "urgent": True}), (4, order), (5, {**order, "order_qty": 0}), (6, {**order, "order_date": None})),
                           table("as_order", []), stored, new)
    assert _found(orders) == {1: "unknown product", 3: "inserted", 4: "already stored", 5: "bad quantity", 6: "missing value"}
    kept = orders.filter("change_no = 3").first()
    assert (kept.order_key, kept.delivered_qty, kept.urgent_flag, kept.order_status) == ("K1", 0, "Y", "URGENT")


def test_substitute_inserts_refuse_equal_rows(entries, table):
    stored = table("substitute_master", [(7, "M1", None, "S1", None, "washer", None)])
    pair = {"child_pkid": "m1", "substitute_pkid": "s1"}
    found = insert_substitutes(entries((1, {**pair, "description": "washer"}), (2, pair), (3, {**pair, "description": ""}), (4, {"child_pkid": "M1"})), stored, D)
    assert _found(found) == {1: "already stored", 2: "inserted", 3: "already stored", 4: "missing value"}


def test_insert_job_writes_the_enlarged_tables(spark, small_dir, tmp_path):
    found = change_jobs.master_insert_changes(spark, small_dir, out_dir=str(tmp_path / "out")).collect()
    assert len({r.change_no for r in found}) == len(found) == spark.read.parquet(f"{small_dir}/planner_change.parquet").filter("action = 'insert'").count()
    for name in ("product_master", "bom_master", "substitute_master", "as_order"):
        added = sum(r.table_name == name and r.outcome == "inserted" for r in found)
        assert spark.read.parquet(str(tmp_path / "out" / name)).count() == spark.read.parquet(f"{small_dir}/{name}.parquet").count() + added > added > 0


def test_unreadable_date_keeps_the_stored_one(spark, table):
    stored = table("purchase_order", [(k, None, "M", None, None, 1, D, None, None, None, None) for k in (1, 2, 3)])
    edits = spark.createDataFrame([(1, "eta", "soon", 1), (2, "eta", None, 2), (3, "eta", "2025-01-02", 3)], "po_id long, column string, value string, edit_no long")
    found = patch_purchase_orders(stored, edits, dt.datetime(2024, 12, 17))
    assert {r.po_id: r.eta for r in found.collect()} == {1: D, 2: None, 3: dt.date(2025, 1, 2)}


def test_site_rule_is_skipped_without_sites(spark, table):
    lines = spark.createDataFrame([("f", 1, "P1", "N", "C", "X", None)],
                                  "file_name string, line_no long, pn string, part_name string, customer string, plant_site string, car_type string")
    accepted, _ = load_products(lines, table("product_master", []), table("plant_site", []), D)
    assert accepted.count() == 1


def test_substitute_file_may_lack_texts(spark, table):
    stored = table("substitute_master", [(1, "A", None, "B", None, None, D)])
    lines = spark.createDataFrame([("f", 1, "A", "B"), ("f", 2, "A", "C")], "file_name string, line_no long, child_pkid string, substitute_pkid string")
    accepted, rejected = load_substitutes(lines, stored, D)
    assert accepted.count() == 1 and [r.reason for r in rejected.collect()] == ["exact duplicate"]


def test_csv_export_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" a\t",), ("b ",)], "name string")
    assert sorted(r[0] for r in read_csv_export(spark, export_csv(rows, str(tmp_path / "out"))).collect()) == [" a\t", "b "]
