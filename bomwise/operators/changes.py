"""Changes that planners type: new values of stored rows, new rows, and deletes.

Tables are immutable, so each function returns the new table or the outcome of
every entry, and the jobs write new table versions. Entries are applied in the
order of ``change_no``: each meets the tables as the entries before it left them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomwise.functions import is_blank, norm_key, strip_ws
from bomwise.operators.loads import ALREADY_STORED, SUBSTITUTE_TEXT, site_codes, substitute_match_key
from bomwise.operators.orders import ORDER_COLUMNS
from bomwise.operators.validate import any_blank, first_failure, known_keys, repeated_keys

PRODUCT_COLUMNS = ["pn", "part_name", "car_type", "customer", "plant_site", "reg_date"]


def update_products(products: DataFrame, lines: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite attributes of stored products from lines with a known key.

    A line applies when its normalised pn equals the normalised pn of exactly
    one stored product, its part_name, customer and plant_site are not blank
    and the site is registered; the last such line of a pn wins. Returns the
    whole new table and the refused lines of known products.
    """
    stored_keys = (products.groupBy(norm_key("pn").alias("_pn")).agg(F.count(F.lit(1)).alias("_n"))
                   .filter("_n = 1").select("_pn"))
    norm = (lines.withColumn("_pn", norm_key("pn"))
            .withColumns({c: norm_key(c) for c in ("part_name", "customer", "plant_site")})
            .join(stored_keys, "_pn", "left_semi"))
    norm = known_keys(norm, "plant_site", site_codes(sites), "site_code", "_site_ok")
    reason = first_failure([("missing value", any_blank(["part_name", "customer", "plant_site"])),
                            ("unknown site", ~F.col("_site_ok"))])
    checked = norm.withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull())
    car = F.when(is_blank("car_type"), F.lit(None).cast("string")).otherwise(strip_ws("car_type"))
    last = (good.groupBy("_pn")
            .agg(F.max_by(F.struct("part_name", car.alias("car_type"), "customer", "plant_site"),
                          F.struct("file_name", "line_no")).alias("_c")))
    joined = products.withColumn("_pn", norm_key("pn")).join(last, "_pn", "left")
    c = F.col("_c")
    new = joined.select("pn", *[F.when(c.isNotNull(), c[k]).otherwise(F.col(k)).alias(k)
                                for k in ("part_name", "car_type", "customer", "plant_site")], "reg_date")
    refused = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "pn", "reason")
    return new.select(*PRODUCT_COLUMNS), refused


def edit_bom_quantities(bom: DataFrame, edits: DataFrame) -> DataFrame:
    """Stored BOM lines with the last accepted quantity of each pair; a quantity must be finite and above zero."""
    usable = F.col("bom_qty").isNotNull() & (F.col("bom_qty") > 0) & (F.col("bom_qty") < float("inf"))
    last = (edits.filter(usable).groupBy(norm_key("parent_pn").alias("_p"), norm_key("child_pkid").alias("_c"))
            .agg(F.max_by("bom_qty", "change_no").alias("_qty")))
    joined = bom.join(last, (norm_key("parent_pn") == F.col("_p")) & (norm_key("child_pkid") == F.col("_c")), "left")
    return joined.select("parent_pn", "child_pkid", F.coalesce("_qty", "bom_qty").alias("bom_qty"), "created_at")


SUBSTITUTE_FIELDS = ("child_pkid", "child_pkid_name", "substitute_pkid", "substitute_pkid_name", "description")


def edit_substitutes(substitutes: DataFrame, edits: DataFrame) -> DataFrame:
    """Stored substitutes with all fields of their last accepted edit, emptied ones included."""
    last = (edits.filter(~is_blank("child_pkid") & ~is_blank("substitute_pkid")).groupBy("sub_id")
            .agg(F.max_by(F.struct(*SUBSTITUTE_FIELDS), "change_no").alias("_e")))
    edit = F.col("_e")
    fields = [F.when(edit.isNotNull(), edit[c]).otherwise(F.col(c)).alias(c) for c in SUBSTITUTE_FIELDS]
    return substitutes.join(last, "sub_id", "left").select("sub_id", *fields, "reg_date")


# ---------------------------------------------------------------- inserts

INSERTED = "inserted"
NEVER = 2**63 - 1


def _outcomes(entries: DataFrame, rules: list[tuple[str, Column]], keys: list[str]) -> DataFrame:
    """Entries with their ``outcome``: the first rule they fail, or inserted. A key can be inserted once."""
    checked = entries.withColumn("outcome", first_failure(rules))
    checked = repeated_keys(checked, [], keys, F.col("outcome").isNull(), keep="first", order="change_no")
    outcome = F.when(F.col("_repeated"), F.lit(ALREADY_STORED)).otherwise(F.coalesce("outcome", F.lit(INSERTED)))
    return checked.withColumn("outcome", outcome).drop("_repeated")


def insert_products(entries: DataFrame, products: DataFrame, sites: DataFrame, as_of: dt.date) -> DataFrame:
    """New products with their outcome: missing value, unknown site, already stored or inserted."""
    named = entries.withColumns({c: norm_key(c) for c in ("pn", "part_name", "customer", "plant_site")})
    named = known_keys(named, "plant_site", site_codes(sites), "site_code", "_site")
    named = known_keys(named, "pn", products.select(norm_key("pn").alias("pn")), "pn", "_stored")
    checked = _outcomes(named, [("missing value", any_blank(["pn", "part_name", "customer", "plant_site"])),
                                ("unknown site", ~F.col("_site")), (ALREADY_STORED, F.col("_stored"))], ["pn"])
    car_type = F.when(~is_blank("car_type"), strip_ws("car_type"))
    return checked.withColumns({"car_type": car_type, "reg_date": F.lit(as_of).cast("date")}).select("change_no", "outcome", *PRODUCT_COLUMNS)


def _with_product(entries: DataFrame, key: str, products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Adds ``_known``: the product was stored, or inserted by an earlier entry."""
    new = new_products.filter(F.col("outcome") == INSERTED).select(F.col("pn").alias("_pn"), F.col("change_no").alias("_since"))
    since = (products.select(norm_key("pn").alias("_pn"), F.lit(-NEVER).alias("_since")).unionByName(new)
             .groupBy("_pn").agg(F.min("_since").alias("_since")))
    return (entries.join(since, F.col(key) == F.col("_pn"), "left")
            .withColumn("_known", F.coalesce("_since", F.lit(NEVER)) < F.col("change_no")).drop("_pn", "_since"))


def insert_bom_lines(entries: DataFrame, bom: DataFrame, products: DataFrame, new_products: DataFrame, as_of: dt.date) -> DataFrame:
    """New BOM lines with their outcome; the parent must be a product by then."""
    lines = entries.withColumns({c: norm_key(c) for c in ("parent_pn", "child_pkid")})
    lines = _with_product(lines, "parent_pn", products, new_products)
    pair = F.struct("parent_pn", "child_pkid")
    stored = bom.select(F.struct(norm_key("parent_pn").alias("parent_pn"), norm_key("child_pkid").alias("child_pkid")).alias("_pair"))
    lines = known_keys(lines, pair, stored, "_pair", "_stored")
    usable = (F.col("bom_qty") > 0) & (F.col("bom_qty") < float("inf"))
    checked = _outcomes(lines, [("missing value", any_blank(["parent_pn", "child_pkid"]) | F.col("bom_qty").isNull()), ("bad quantity", ~usable),
                                ("unknown product", ~F.col("_known")), (ALREADY_STORED, F.col("_stored"))], ["parent_pn", "child_pkid"])
    return checked.select("change_no", "outcome", "parent_pn", "child_pkid", "bom_qty", F.lit(as_of).cast("date").alias("created_at"))


def insert_substitutes(entries: DataFrame, substitutes: DataFrame, as_of: dt.date) -> DataFrame:
    """New substitutes, still without ids, with their outcome; a row equal to a stored one in all texts is refused."""
    named = entries.withColumns({c: norm_key(c) for c in ("child_pkid", "substitute_pkid")})
    named = named.withColumn("_k", substitute_match_key(named))
    named = known_keys(named, "_k", substitutes.select(substitute_match_key(substitutes).alias("_key")), "_key", "_stored")
    checked = _outcomes(named, [("missing value", any_blank(["child_pkid", "substitute_pkid"])), (ALREADY_STORED, F.col("_stored"))], ["_k"])
    return checked.select("change_no", "outcome", "child_pkid", "substitute_pkid", *SUBSTITUTE_TEXT, F.lit(as_of).cast("date").alias("reg_date"))


def insert_orders(entries: DataFrame, orders: DataFrame, products: DataFrame, new_products: DataFrame) -> DataFrame:
    """New orders with their outcome; the product must exist by then. Urgent ones get flag Y and status URGENT."""
    named = entries.withColumns({"order_key": norm_key("order_key"), "pn": norm_key("pn"), "delivered_qty": F.coalesce("delivered_qty", F.lit(0))})
    named = _with_product(named, "pn", products, new_products)
    named = known_keys(named, "order_key", orders.select(norm_key("order_key").alias("order_key")), "order_key", "_stored")
    missing = any_blank(["order_key", "pn"]) | F.col("order_qty").isNull() | F.col("order_date").isNull()
    checked = _outcomes(named, [("missing value", missing), ("bad quantity", (F.col("order_qty") <= 0) | (F.col("delivered_qty") < 0)),
                                ("unknown product", ~F.col("_known")), (ALREADY_STORED, F.col("_stored"))], ["order_key"])
    urgent = F.coalesce("urgent", F.lit(False))
    return checked.withColumns({
        "urgent_flag": F.when(urgent, "Y").otherwise("N"), "order_status": F.when(urgent, "URGENT").otherwise("OPEN"),
        "completion_date": F.lit(None).cast("date")}).select("change_no", "outcome", *ORDER_COLUMNS)


# ---------------------------------------------------------------- deletes

# Key columns of the tables that take deletes.
DELETE_KEYS = {"product_master": ("pn",), "bom_master": ("parent_pn", "child_pkid"), "substitute_master": ("sub_id",),
               "plant_site": ("site_code",), "as_order": ("order_key",)}


def row_key(table: str, place: int) -> Column:
    """A part of a row's key as text; site codes are compared as stored, other texts normalised."""
    columns = DELETE_KEYS[table]
    if place >= len(columns):
        return F.lit("")
    column = columns[place]
    return F.col(column).cast("string") if column in ("sub_id", "site_code") else norm_key(column)


def delete_outcomes(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each request with its key (``k0``, ``k1``) and ``outcome``, as if applied in the order of ``change_no``.

    A product can go only after the last of its orders, so its requests are
    compared with the change that deletes that order.
    """
    def requested(place: int) -> Column:
        out = F.lit(None).cast("string")
        for table in DELETE_KEYS:
            out = F.when(F.col("table_name") == table, row_key(table, place)).otherwise(out)
        return out.alias(f"k{place}")

    asked = requests.select("change_no", "table_name", requested(0), requested(1))
    stored = None
    for name, table in tables.items():
        keys = table.select(F.lit(name).alias("table_name"), row_key(name, 0).alias("k0"), row_key(name, 1).alias("k1"))
        stored = keys if stored is None else stored.unionByName(keys)
    stored = stored.distinct().withColumn("_stored", F.lit(True))
    gone = asked.filter(F.col("table_name") == "as_order").groupBy(F.col("k0").alias("_order")).agg(F.min("change_no").alias("_gone"))
    orders = tables["as_order"].join(gone, norm_key("order_key") == F.col("_order"), "left")
    held = (orders.groupBy(norm_key("pn").alias("k0")).agg(F.max(F.coalesce("_gone", F.lit(2**63 - 1))).alias("_held"))
            .withColumn("table_name", F.lit("product_master")))
    known = asked.join(stored, ["table_name", "k0", "k1"], "left").join(held, ["table_name", "k0"], "left")
    free = F.col("_stored") & (F.col("change_no") > F.coalesce("_held", F.lit(-(2**63) + 1)))
    first = F.min(F.when(free, F.col("change_no"))).over(Window.partitionBy("table_name", "k0", "k1"))
    outcome = (F.when(F.col("_stored").isNull(), "not found").when(~free, "refused")
               .when(F.col("change_no") == first, "deleted").otherwise("not found"))
    return known.withColumn("outcome", outcome).select("change_no", "table_name", "k0", "k1", "outcome")
