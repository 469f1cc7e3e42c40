"""Purchase orders: numbering, surrogate ids, uploads, cell edits, board order, ETA alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomwise.functions import blank_to_null, is_blank, norm_key, parse_whole, strict_date, with_global_rank
from bomwise.operators.validate import conform_columns, first_failure
from bomwise.schemas import PO_DEFAULT_STATUS, PO_DONE, PO_STAGES

PO_COLUMNS = ["po_id", "po_number", "pkid", "supplier", "order_date", "order_qty", "eta", "status", "remarks",
              "updated_at", "updated_by"]


def day_prefix(as_of: dt.date) -> str:
    return f"PO-{as_of.strftime('%Y%m%d')}-"


def highest_number(existing: DataFrame, as_of: dt.date) -> int:
    """The day's highest stored sequence number, compared as numbers (0 when none)."""
    prefix = day_prefix(as_of)
    seq = F.substring_index("po_number", "-", -1).try_cast("bigint")
    value = existing.filter(F.col("po_number").startswith(prefix)).agg(F.max(seq)).first()[0]
    return int(value or 0)


def assign_po_numbers(new: DataFrame, existing: DataFrame, as_of: dt.date, order: list[Column | str],
                      name: str = "po_number") -> DataFrame:
    """Number ``new`` rows ``PO-YYYYMMDD-NNN`` after the day's highest stored number, in ``order``.

    At least three digits (``%03d``), so 1000 and beyond keep all their digits.
    """
    n0 = highest_number(existing, as_of)
    ranked = with_global_rank(new, order, "_seq")
    number = F.concat(F.lit(day_prefix(as_of)), F.format_string("%03d", F.col("_seq") + F.lit(n0)))
    return ranked.withColumn(name, number).drop("_seq")


def assign_ids(new: DataFrame, existing: DataFrame, id_col: str, order: list[Column | str],
               name: str = "id") -> DataFrame:
    """Unique ids above the largest stored ``id_col``, increasing along ``order``.

    A global sort followed by ``monotonically_increasing_id``: ids grow with
    the sort order across partitions; gaps are allowed. Only the stored
    maximum (one value) reaches the driver.
    """
    top = existing.agg(F.max(id_col)).first()[0] or 0
    return (new.orderBy(*order)
            .withColumn(name, (F.lit(int(top)) + F.lit(1) + F.monotonically_increasing_id()).cast("bigint")))


def eta_alert(as_of: dt.date, days: int = 3) -> Column:
    """done / normal / delayed / imminent / normal, first matching rule."""
    today = F.lit(as_of).cast("date")
    return (F.when(F.col("status").isin(*PO_DONE), F.lit("done"))
            .when(F.col("eta").isNull(), F.lit("normal"))
            .when(F.col("eta") < today, F.lit("delayed"))
            .when(F.date_diff(F.col("eta"), today) <= days, F.lit("imminent"))
            .otherwise(F.lit("normal")))


def eta_alerts(po: DataFrame, as_of: dt.date, days: int = 3) -> DataFrame:
    return po.select("po_id", "pkid", "status", "eta", eta_alert(as_of, days).alias("alert"))


def stage() -> Column:
    out = None
    for i, s in enumerate(PO_STAGES, start=1):
        out = F.when(F.col("status") == s, F.lit(i)) if out is None else out.when(F.col("status") == s, F.lit(i))
    return out.otherwise(F.lit(len(PO_STAGES) + 1))


def purchase_board(po: DataFrame) -> DataFrame:
    """Every purchase order with ``pos``: stage, then ETA (NULL last), then po_id."""
    ranked = with_global_rank(po.withColumn("_stage", stage()),
                              [F.col("_stage"), F.col("eta").asc_nulls_last(), F.col("po_id")], "pos")
    return ranked.select("pos", *[c for c in PO_COLUMNS if c != "updated_by"])


UPLOAD_HEADERS = ["PKID", "SUPPLIER", "ORDER QTY", "ETA"]
UPLOAD_OPTIONAL = ["STATUS", "REMARKS"]


def load_purchase_orders(raw: DataFrame, existing: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Parse, default and number a purchase upload; ``(accepted, rejected)`` by 1-based ``row_no``.

    Order Qty must be a whole number (sign not checked) and ETA a yyyy-mm-dd
    date or blank; blank status is ``PO Issued``, blank remarks ``''``.
    Accepted lines are numbered in row order after the day's highest number.
    """
    lines = conform_columns(raw, UPLOAD_HEADERS, UPLOAD_OPTIONAL, keep=["row_no"])
    qty = parse_whole("ORDER QTY")
    eta = strict_date("ETA")
    reason = first_failure([
        ("bad quantity", qty.isNull()),
        ("bad eta", ~is_blank("ETA") & eta.isNull()),
    ])
    checked = lines.withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull()).select(
        "row_no", norm_key("PKID").alias("pkid"), blank_to_null("SUPPLIER").alias("supplier"),
        qty.alias("order_qty"), eta.alias("eta"),
        F.when(is_blank("STATUS"), F.lit(PO_DEFAULT_STATUS)).otherwise(F.col("STATUS")).alias("status"),
        F.when(is_blank("REMARKS"), F.lit("")).otherwise(F.col("REMARKS")).alias("remarks"),
        F.lit(as_of).cast("date").alias("order_date"))
    numbered = assign_po_numbers(good, existing, as_of, [F.col("row_no")])
    rejected = checked.filter(F.col("reason").isNotNull()).select("row_no", "reason")
    return numbered.select("row_no", "po_number", "pkid", "supplier", "order_qty", "eta", "status", "remarks",
                           "order_date"), rejected


PATCHABLE = ("eta", "status", "remarks")


def patch_purchase_orders(po: DataFrame, edits: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply cell edits ``(po_id, column, value, edit_no)`` to eta, status or remarks.

    Per (po_id, column) the edit with the greatest ``edit_no`` wins; a NULL
    value sets the cell to NULL. Edited rows get ``updated_at = now``. Edits
    to other columns or unknown ids change nothing.
    """
    valid = edits.filter(F.col("column").isin(*PATCHABLE))
    last = valid.groupBy("po_id", "column").agg(F.max_by("value", "edit_no").alias("value"))
    per_id = last.groupBy("po_id").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("_m"))
    joined = po.join(per_id, "po_id", "left")
    m = F.col("_m")

    def cell(c: str, cast: str | None = None) -> Column:
        new = F.element_at(m, F.lit(c))
        if cast == "date":
            # An unreadable date leaves the stored one; only an emptied cell clears it.
            new = F.when(is_blank(new), F.lit(None).cast("date")).otherwise(F.coalesce(strict_date(new), F.col(c)))
        return F.when(m.isNotNull() & F.map_contains_key(m, F.lit(c)), new).otherwise(F.col(c)).alias(c)

    return joined.select("po_id", "po_number", "pkid", "supplier", "order_date", "order_qty",
                         cell("eta", "date"), cell("status"), cell("remarks"),
                         F.when(m.isNotNull(), F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at"))
                         .alias("updated_at"), "updated_by")


def purchase_coverage(short: DataFrame, po: DataFrame, as_of: dt.date, days: int = 3) -> DataFrame:
    """How much of each short component's shortage its open purchase orders cover.

    ``short`` holds (pkid, total_shortage). Open purchase orders are those not
    Arrived or Obsoleted, with a positive quantity, keyed by normalised pkid;
    they are summed per component before the join (one row per component
    reaches it). ``covered_qty = min(open_qty, shortage)``; ``uncovered_qty``
    is the rest; ``first_eta`` is the earliest expected arrival and
    ``delayed_qty`` the open quantity already overdue. Purchase orders never
    change the shortage itself.
    """
    open_po = (po.filter(~F.coalesce(F.col("status").isin(*PO_DONE), F.lit(False)) & (F.col("order_qty") > 0))
               .select(norm_key("pkid").alias("pkid"), "order_qty", "eta")
               .groupBy("pkid")
               .agg(F.sum("order_qty").cast("bigint").alias("open_qty"),
                    F.count(F.lit(1)).cast("bigint").alias("open_orders"),
                    F.min("eta").alias("first_eta"),
                    F.coalesce(F.sum(F.when(F.col("eta") < F.lit(as_of).cast("date"), F.col("order_qty"))),
                               F.lit(0)).cast("bigint").alias("delayed_qty")))
    joined = short.select("pkid", "total_shortage").join(open_po, "pkid", "left")
    open_qty = F.coalesce(F.col("open_qty"), F.lit(0)).cast("decimal(38,6)")
    covered = F.least(open_qty, F.col("total_shortage")).cast("decimal(38,6)")
    return joined.select("pkid", "total_shortage", F.coalesce("open_qty", F.lit(0)).cast("bigint").alias("open_qty"),
                         F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
                         covered.alias("covered_qty"),
                         (F.col("total_shortage") - covered).cast("decimal(38,6)").alias("uncovered_qty"),
                         "first_eta", F.coalesce("delayed_qty", F.lit(0)).cast("bigint").alias("delayed_qty"))
