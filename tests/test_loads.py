"""Upload loads, stock sheets, purchase numbering and other row-level rules on hand-made lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bomwise.functions import lenient_quantity, norm_key, parse_decimal6, strict_date, strip_ws
from bomwise.operators import loads as L
from bomwise.operators import purchases as P
from bomwise.operators.validate import MissingColumnsError, conform_columns
from bomwise.plans import upload_jobs

D = dt.date
AS_OF = D(2024, 12, 17)


def test_product_load_rules_and_counts(table):
    sites = table("plant_site", [("VARDA", None, None, None), ("SITE_CODE", None, None, None)])
    stored = table("product_master", [("P1", "MOUNT", None, "C", "VARDA", None)])
    lines = table("product_upload", [(f"f.csv", i + 1, *r) for i, r in enumerate([
        ("PN", "PART_NAME", "CUSTOMER", "PLANT_SITE", "CAR_TYPE"),
        (" p2 ", "pad", "c", "varda", " "),
        ("P2", "PAD 2", "C", "VARDA", "SUV"),
        ("p1", "MOUNT", "C", "VARDA", None),
        ("P3", "HOSE", "C", "NOWHERE", None),
        ("P4", "", "C", "VARDA", None),
    ])])
    accepted, rejected = L.load_products(lines, stored, sites, AS_OF)
    assert [(r.pn, r.part_name, r.car_type, r.reg_date) for r in accepted.collect()] == [("P2", "PAD", None, AS_OF)]
    got = {r.line_no: r.reason for r in rejected.collect()}
    assert got == {1: "unknown site", 3: "repeated key", 4: "already stored", 5: "unknown site", 6: "missing value"}
    assert accepted.count() + rejected.count() == lines.count()
    without_sites, _ = L.load_products(lines, stored, sites.limit(0), AS_OF, sites_registered=False)
    assert {r.pn for r in without_sites.collect()} == {"P2", "P3"}


def test_bom_load_quantity_and_key_rules(table):
    products = table("product_master", [("P1", "MOUNT", None, "C", "A", None)])
    stored = table("bom_master", [("P1", "M1", 1.0, None)])
    lines = table("bom_upload", [("b.csv", i + 1, *r) for i, r in enumerate([
        ("PARENT_PN", "CHILD_PKID", "BOM_QTY"), ("P1", "M2", "abc"), ("P1", "M2", "0"), ("P1", "M2", "-1"),
        ("P1", "M2", "NaN"), ("P1", "M2", "1e3"), ("P1", "m2", "2"), ("P9", "M3", "1"), ("p1 ", "M1", "1"),
        ("P1", "M4", " "), ("P1", "M5", "0.0000004")])])
    accepted, rejected = L.load_bom(lines, stored, products, AS_OF)
    assert [(r.parent_pn, r.child_pkid, r.bom_qty) for r in accepted.collect()] == [("P1", "M2", Decimal("1000"))]
    got = {r.line_no: r.reason for r in rejected.collect()}
    assert got == {2: "bad quantity", 3: "bad quantity", 4: "bad quantity", 5: "bad quantity", 7: "repeated key",
                   8: "unknown parent", 9: "already stored", 10: "missing value", 11: "bad quantity"}


def test_po_numbers_continue_numerically_past_999(table):
    existing = table("purchase_order", [
        (1, "PO-20241217-999", "M1", None, None, 1, None, None, None, None, None),
        (2, "PO-20241217-998", "M1", None, None, 1, None, None, None, None, None),
        (3, "PO-20241216-1500", "M1", None, None, 1, None, None, None, None, None)])
    new = existing.sparkSession.createDataFrame([(20,), (10,)], "po_id bigint")
    got = [(r.po_id, r.po_number) for r in P.assign_po_numbers(new, existing, AS_OF, ["po_id"]).orderBy("po_id").collect()]
    assert got == [(10, "PO-20241217-1000"), (20, "PO-20241217-1001")]
    fresh = P.assign_po_numbers(new, existing.limit(0), AS_OF, ["po_id"]).orderBy("po_id").collect()
    assert [r.po_number for r in fresh] == ["PO-20241217-001", "PO-20241217-002"]


def test_surrogate_ids_are_distinct_increasing_and_above_stored(spark, table):
    stored = table("substitute_master", [(41, "M1", None, "S1", None, None, None)])
    new = spark.range(0, 500).select(F.lit("f.csv").alias("file_name"), (F.col("id") + 1).alias("line_no"))
    rows = P.assign_ids(new.repartition(7), stored, "sub_id", ["file_name", "line_no"]).collect()
    ids = [r.id for r in sorted(rows, key=lambda r: r.line_no)]
    assert len(set(ids)) == 500 and min(ids) > 41 and ids == sorted(ids)


def test_eta_alert_boundaries(table):
    def po(i, eta, status="PO Issued"):
        return (i, None, "M1", None, None, 1, eta, status, None, None, None)
    rows = [po(1, AS_OF - dt.timedelta(days=1)), po(2, AS_OF), po(3, AS_OF + dt.timedelta(days=3)),
            po(4, AS_OF + dt.timedelta(days=4)), po(5, None), po(6, AS_OF, "Arrived"), po(7, AS_OF, "arrived")]
    got = {r.po_id: r.alert for r in P.eta_alerts(table("purchase_order", rows), AS_OF).collect()}
    assert got == {1: "delayed", 2: "imminent", 3: "imminent", 4: "normal", 5: "normal", 6: "done", 7: "imminent"}


def test_purchase_board_order(table):
    def po(i, status, eta):
        return (i, None, "M1", None, None, 1, eta, status, None, None, None)
    rows = [po(1, "Arrived", D(2024, 1, 1)), po(2, "PO Issued", None), po(3, "PO Issued", D(2024, 5, 1)),
            po(4, "in-transit", D(2023, 1, 1)), po(5, "In-Transit", D(2024, 1, 1)), po(6, None, None)]
    board = P.purchase_board(table("purchase_order", rows))
    assert [r.po_id for r in board.orderBy("pos").collect()] == [3, 2, 5, 1, 4, 6]
    assert [r.pos for r in board.orderBy("pos").collect()] == [1, 2, 3, 4, 5, 6]


def test_purchase_upload_parses_defaults_and_numbers(spark, table):
    raw = spark.createDataFrame([
        (1, " m1 ", " Acme ", "10", "2024-12-20", "", ""),
        (2, "M2", "nan", "x", "2024-12-20", "PO Issued", "r"),
        (3, "M3", "", "-4", "", "Arrived", None),
        (4, "M4", "B", "5", "20/12/2024", None, None)],
        "row_no bigint, PKID string, Supplier string, `Order Qty` string, ETA string, Status string, Remarks string")
    accepted, rejected = P.load_purchase_orders(raw, table("purchase_order", []), AS_OF)
    got = {r.row_no: (r.po_number, r.pkid, r.supplier, r.order_qty, r.eta, r.status, r.remarks)
           for r in accepted.collect()}
    assert got == {1: ("PO-20241217-001", "M1", "Acme", 10, D(2024, 12, 20), "PO Issued", ""),
                   3: ("PO-20241217-002", "M3", None, -4, None, "Arrived", "")}
    assert sorted((r.row_no, r.reason) for r in rejected.collect()) == [(2, "bad quantity"), (4, "bad eta")]


def test_conform_columns_names_missing_and_adds_optional(spark):
    df = spark.createDataFrame([("k", "p")], "` order_key ` string, pn string")
    try:
        conform_columns(df, ["ORDER_KEY", "PN", "ORDER_QTY"])
    except MissingColumnsError as exc:
        assert "ORDER_QTY" in str(exc)
    else:
        raise AssertionError("expected a missing-column error")
    out = conform_columns(df, ["ORDER_KEY", "PN"], ["URGENT_FLAG"])
    assert out.columns == ["ORDER_KEY", "PN", "URGENT_FLAG"]


def test_substitute_exact_duplicates_treat_null_as_empty(table):
    subs = table("substitute_master", [(1, "M1", None, "S1", "", "", None), (2, " m1", "", "S1", None, None, None),
                                       (3, "M1", None, "S1", None, "other", None)])
    assert [(r.sub_id, r.first_sub_id) for r in L.exact_duplicates(subs).collect()] == [(2, 1)]


def test_global_rank_is_dense_and_follows_the_order(spark):
    from bomwise.functions import with_global_rank
    # Many small partitions and tied first keys; the second key breaks ties.
    df = spark.range(0, 2000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b")).repartition(13)
    ranked = with_global_rank(df, [F.col("a").desc(), F.col("b")], "rank").collect()
    got = sorted(ranked, key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, 2001))
    assert [(r.a, r.b) for r in got] == sorted(((r.a, r.b) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_preview_keeps_first_lines_per_file_with_totals(spark):
    from bomwise.operators.search import preview
    lines = spark.createDataFrame([("f1", i) for i in range(1, 26)] + [("f2", 7)], "file_name string, line_no bigint")
    got = sorted((r.file_name, r.line_no, r.total_lines) for r in preview(lines, 10).collect())
    assert got == [("f1", i, 25) for i in range(1, 11)] + [("f2", 7, 1)]


def test_purchase_coverage_splits_shortage_into_covered_and_uncovered(spark, table):
    short = spark.createDataFrame([("M1", Decimal("100")), ("M2", Decimal("5")), ("M3", Decimal("7"))],
                                  "pkid string, total_shortage decimal(38,6)")

    def po(i, pkid, qty, eta, status="PO Issued"):
        return (i, None, pkid, None, None, qty, eta, status, None, None, None)
    pos = table("purchase_order", [po(1, "m1 ", 30, D(2024, 12, 10)), po(2, "M1", 20, D(2024, 12, 20)),
                                   po(3, "M1", 500, None, "Arrived"), po(4, "M2", 9, None), po(5, "M2", -3, None)])
    got = {r.pkid: (r.open_qty, r.open_orders, r.covered_qty, r.uncovered_qty, r.first_eta, r.delayed_qty)
           for r in P.purchase_coverage(short, pos, AS_OF).collect()}
    assert got == {"M1": (50, 2, Decimal("50"), Decimal("50"), D(2024, 12, 10), 30),
                   "M2": (9, 1, Decimal("5"), Decimal("0"), None, 0),
                   "M3": (0, 0, Decimal("0"), Decimal("7"), None, 0)}


def test_upsert_reads_the_stored_dates_once(spark, table, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(pkid):
        read.add(1)
        return pkid

    day = dt.date(2024, 12, 23)
    stored = table("inventory_master", [(f"M{i}", "A", day, i) for i in range(20)])
    stored = stored.withColumn("pkid", counted.asNondeterministic()("pkid"))
    path = upload_jobs.upsert_history(spark, str(tmp_path / "history"), table("inventory_master", [("M3", "A", day, 99), ("M20", "A", day, 20)]), stored)
    assert read.value == 20
    now = {r.pkid: r.pkid_qty for r in upload_jobs.read_history(spark, path, stored).collect()}
    assert now == {**{f"M{i}": i for i in range(21)}, "M3": 99}


def test_file_lines_are_checked_once_for_both_outcomes(table):
    products = table("product_master", [("P1", "MOUNT", None, "C", "A", None)])
    lines = table("bom_upload", [("f", 1, "p1 ", "M1", "2"), ("f", 2, "P9", "M1", "2")])
    accepted, rejected = L.load_bom(lines, table("bom_master", []), products, AS_OF)
    assert accepted.inputFiles() and set(accepted.inputFiles()) == set(rejected.inputFiles())
    assert [r.parent_pn for r in accepted.collect()] == ["P1"] and [r.reason for r in rejected.collect()] == ["unknown parent"]


def test_clean_and_unclean_cells_read_alike(spark):
    cells = ["AB-1", "ab-1", "a b", "`x{", "\u00df", "12", "-1.5", "2024-02-29", "2023-02-29"]
    outer = ["", " ", "\n", "\u00a0", "\u3000\t"]
    df = spark.createDataFrame([(c, a + c + b) for c in cells for a in outer for b in outer], "plain string, cell string")
    for read in (norm_key, strip_ws, lenient_quantity, parse_decimal6, strict_date):
        assert df.filter(~read("cell").eqNullSafe(read("plain"))).count() == 0
    assert {r[0]: r[1] for r in df.select("plain", norm_key("cell")).collect()} == {c: c.upper() for c in cells}
    assert {str(r[0]) for r in df.select(strict_date("cell")).collect()} == {"None", "2024-02-29"}
