"""Declared schemas of the stored tables and upload files, and fixed labels.

Stored tables are read with these column types so every job sees the same
types whatever the file writer chose. Upload files hold text cells only; they
are parsed by the validation operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DBL = T.StringType(), T.LongType(), T.DateType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORED = {
    "plant_site": _schema(("site_code", S), ("site_name", S), ("region", S), ("created_at", D)),
    "product_master": _schema(("pn", S), ("part_name", S), ("car_type", S), ("customer", S),
                              ("plant_site", S), ("reg_date", D)),
    "bom_master": _schema(("parent_pn", S), ("child_pkid", S), ("bom_qty", DBL), ("created_at", D)),
    "substitute_master": _schema(("sub_id", L), ("child_pkid", S), ("child_pkid_name", S),
                                 ("substitute_pkid", S), ("substitute_pkid_name", S),
                                 ("description", S), ("reg_date", D)),
    "inventory_master": _schema(("pkid", S), ("plant_site", S), ("snapshot_date", D), ("pkid_qty", L)),
    "as_inventory_master": _schema(("pn", S), ("location", S), ("snapshot_date", D), ("qty", L)),
    "as_order": _schema(("order_key", S), ("pn", S), ("order_qty", L), ("delivered_qty", L),
                        ("order_date", D), ("urgent_flag", S), ("order_status", S),
                        ("completion_date", D)),
    "purchase_order": _schema(("po_id", L), ("po_number", S), ("pkid", S), ("supplier", S),
                              ("order_date", D), ("order_qty", L), ("eta", D), ("status", S),
                              ("remarks", S), ("updated_at", T.TimestampNTZType()),
                              ("updated_by", S)),
}

UPLOADS = {
    "order_upload": _schema(("file_name", S), ("line_no", L), ("order_key", S), ("pn", S),
                            ("order_qty", S), ("delivered_qty", S), ("order_date", S),
                            ("urgent_flag", S)),
    "product_upload": _schema(("file_name", S), ("line_no", L), ("pn", S), ("part_name", S),
                              ("customer", S), ("plant_site", S), ("car_type", S)),
    "bom_upload": _schema(("file_name", S), ("line_no", L), ("parent_pn", S), ("child_pkid", S),
                          ("bom_qty", S)),
}

# Order states; OPEN and URGENT are the active ones.
ORDER_STATUSES = ("OPEN", "URGENT", "CLOSED", "CANCELLED")
ACTIVE_STATUSES = ("OPEN", "URGENT")

# Purchase-order stages in board order; anything else sorts after them.
PO_STAGES = ("PO Issued", "In-Transit", "Arrived", "Obsoleted")
PO_DONE = ("Arrived", "Obsoleted")
PO_DEFAULT_STATUS = "PO Issued"

# The seven after-sales stock locations (warehouses and in-transit stock), in
# report order, with the report column each one fills.
AS_LOCATIONS = (
    ("114(A/S창고)", "as_114"),
    ("114C(천안 A/S창고)", "as_114c"),
    ("114R(부산 A/S창고)", "as_114r"),
    ("111H(HMC창고)", "as_111h"),
    ("운송중(927SF)", "as_927sf"),
    ("운송중(111S)", "as_111s"),
    ("운송중(DEY)", "as_dey"),
)

# Text printed for a substitute that has no stock row ("no stock").
NO_STOCK_TEXT = "재고 없음"

# Korean column labels of the planners' report files.
R1_LABELS = {
    "total_order_qty": "총 주문 수량",
    "total_delivered_qty": "납품완료수량",
    "net_remaining_qty": "순 잔여수량",
    "short_pkid_count": "부족 PKID 개수",
    "short_pkids": "결품 부품 상세",
}
R2_LABELS = {
    "shortage_sites": "결품 발생처",
    "total_required": "총 소요량",
    "total_stock": "총 재고",
    "total_shortage": "총 결품 수량",
    "substitutes": "추천 대체품",
    "substitute_descriptions": "추천대체품 DESCRIPTION",
    "substitute_stock": "대체품 재고 현황 (SITE별)",
}
R2_SITE_LABELS = ("{site} 소요량", "{site} 재고")
