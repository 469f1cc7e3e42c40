"""Order overrides, purchase-board cell edits, site registration and header matching on hand-made rows."""

from __future__ import annotations

import datetime as dt

from bomwise.operators import loads as L
from bomwise.operators import purchases as P
from bomwise.operators.validate import match_headers

D = dt.date
AS_OF = D(2024, 12, 17)


def test_cell_edits_touch_only_edited_cells(spark, table):
    stamp = dt.datetime(2024, 12, 1, 8, 0)
    po = table("purchase_order", [
        (1, "PO-1", "M1", None, None, 5, D(2024, 12, 20), "PO Issued", "r", stamp, None),
        (2, "PO-2", "M2", None, None, 5, D(2024, 12, 21), "in-transit", "", stamp, None)])
    edits = spark.createDataFrame([(1, "eta", "2024-12-24", 1), (1, "eta", "2024-12-25", 2), (1, "pkid", "X", 3),
                                   (2, "remarks", None, 1), (9, "status", "Arrived", 1)],
                                  "po_id bigint, column string, value string, edit_no int")
    now = dt.datetime(2024, 12, 17, 9, 30)
    got = {r.po_id: (r.pkid, r.eta, r.status, r.remarks, r.updated_at)
           for r in P.patch_purchase_orders(po, edits, now).collect()}
    assert got == {1: ("M1", D(2024, 12, 25), "PO Issued", "r", now), 2: ("M2", D(2024, 12, 21), "in-transit", None, now)}


def test_site_registration_first_line_wins_and_refuses_headers(spark, table):
    sites = table("plant_site", [("VARDA", "Varda", "SEA", None)])
    lines = spark.createDataFrame([("s.csv", 1, " kelto", "Kelto", " "), ("s.csv", 2, "KELTO", "Other", "EU"),
                                   ("s.csv", 3, "SITE CODE", None, None), ("s.csv", 4, "varda", None, None),
                                   ("s.csv", 5, "", None, None)],
                                  "file_name string, line_no bigint, site_code string, site_name string, region string")
    accepted, rejected = L.load_sites(lines, sites, AS_OF)
    assert [(r.site_code, r.site_name, r.region, r.created_at) for r in accepted.collect()] == [
        ("KELTO", "Kelto", None, AS_OF)]
    assert {r.line_no: r.reason for r in rejected.collect()} == {
        2: "repeated key", 3: "header row", 4: "already registered", 5: "missing value"}


def test_headers_match_ignoring_case_and_all_white_space(spark):
    headers = spark.createDataFrame([("114r(부산  a/s창고)",), ("운송중 (DEY)",), ("pn",), ("other",)], "header string")
    got = {r.header: r.canonical for r in match_headers(headers, ["PN", "114R(부산 A/S창고)", "운송중(DEY)"]).collect()}
    assert got == {"114r(부산  a/s창고)": "114R(부산 A/S창고)", "운송중 (DEY)": "운송중(DEY)", "pn": "PN", "other": None}
