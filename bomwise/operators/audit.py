"""Data-quality checks of stored tables and upload lines, and clean-up of stored rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomwise.functions import norm_key, parse_decimal6
from bomwise.operators.loads import HEADER_SITE_CODES, site_codes
from bomwise.schemas import ORDER_STATUSES


def orphan_references(products: DataFrame, refs: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, normalised pn) not among normalised product pns: how many rows carry it.

    ``refs`` maps a table name to a one-column DataFrame of its pn references.
    Rows are counted per pn first (map-side partial aggregation), then
    anti-joined to the product keys.
    """
    known = products.select(norm_key("pn").alias("pn")).distinct()
    out = None
    for name, df in refs.items():
        counted = (df.select(norm_key(df.columns[0]).alias("pn")).groupBy("pn")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                   .join(known, "pn", "left_anti")
                   .select(F.lit(name).alias("table_name"), "pn", "rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def _dup_key_rows(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows whose normalised key occurs more than once (counted per key, then summed)."""
    norm = [norm_key(k).alias(k) if dict(df.dtypes)[k] == "string" else F.col(k) for k in keys]
    per_key = df.select(*norm).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit("unique key").alias("rule"), "violations")


def _row_rules(df: DataFrame, name: str, rules: Mapping[str, Column]) -> DataFrame:
    """Rows that violate each rule, all counted in one pass over the table."""
    counts = [F.struct(F.lit(rule).alias("rule"), F.count_if(violated).cast("bigint").alias("violations")) for rule, violated in rules.items()]
    return df.agg(F.array(*counts).alias("_rules")).select(F.lit(name).alias("table_name"), F.inline("_rules"))


def constraint_audit(t: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule) of the declared keys, ranges, allowed values and lengths.

    The rules on single rows of a table share one aggregation, each key has its
    own; rules with no violation are dropped.
    """
    orders, products, bom = t["as_order"], t["product_master"], t["bom_master"]
    inventory, po, sites = t["inventory_master"], t["purchase_order"], t["plant_site"]
    parts = [
        _dup_key_rows(products, ["pn"], "product_master"),
        _dup_key_rows(sites, ["site_code"], "plant_site"),
        _dup_key_rows(orders, ["order_key"], "as_order"),
        _dup_key_rows(bom, ["parent_pn", "child_pkid"], "bom_master"),
        _dup_key_rows(inventory, ["pkid", "plant_site", "snapshot_date"], "inventory_master"),
        _row_rules(orders, "as_order", {
            "order_qty > 0": ~(F.col("order_qty") > 0),
            "delivered_qty >= 0": ~(F.col("delivered_qty") >= 0),
            "order_status": F.col("order_status").isNull() | ~F.col("order_status").isin(*ORDER_STATUSES)}),
        _row_rules(inventory, "inventory_master", {"pkid_qty >= 0": ~(F.col("pkid_qty") >= 0)}),
        _row_rules(bom, "bom_master", {"bom_qty > 0": ~(F.col("bom_qty") > 0)}),
        _row_rules(po, "purchase_order", {f"length {col}": F.length(col) > limit for col, limit in
                                          (("pkid", 50), ("po_number", 50), ("status", 50), ("supplier", 100))}),
    ]
    known = products.select(norm_key("pn").alias("_pn"), F.lit(True).alias("_known")).distinct()
    refs = (orders.select(norm_key("pn").alias("_pn")).join(known, "_pn", "left")
            .agg(F.count_if(F.col("_known").isNull()).cast("bigint").alias("violations"))
            .select(F.lit("as_order").alias("table_name"), F.lit("pn reference").alias("rule"), "violations"))
    parts.append(refs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)


def header_rows(products: DataFrame, sites: DataFrame) -> DataFrame:
    """Stored header lines: products whose pn normalises to PN, sites whose code to a header name."""
    p = products.filter(norm_key("pn") == "PN").select(F.lit("product_master").alias("table_name"),
                                                       F.col("pn").alias("key_value"))
    s = sites.filter(norm_key("site_code").isin(*HEADER_SITE_CODES)).select(
        F.lit("plant_site").alias("table_name"), F.col("site_code").alias("key_value"))
    return p.unionByName(s)


def purge_header_rows(products: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables without their stored header lines."""
    return (products.filter(~(norm_key("pn") == "PN")),
            sites.filter(~norm_key("site_code").isin(*HEADER_SITE_CODES)))


def unregistered_site_products(products: DataFrame, sites: DataFrame, orders: DataFrame) -> DataFrame:
    """Products whose site is not registered, each ``deleted`` or ``refused`` (it has orders)."""
    codes = site_codes(sites)
    targets = (products.withColumn("_site", norm_key("plant_site"))
               .join(codes, F.col("_site") == F.col("site_code"), "left_anti"))
    ordered = orders.select(norm_key("pn").alias("_pn")).distinct().withColumn("_has_orders", F.lit(True))
    return (targets.withColumn("_pn", norm_key("pn")).join(ordered, "_pn", "left")
            .select("pn", "plant_site",
                    F.when(F.col("_has_orders"), F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome")))


def delete_products(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Products without those whose outcome is ``deleted``; nothing cascades."""
    gone = outcomes.filter(F.col("outcome") == "deleted").select("pn")
    return products.join(gone, "pn", "left_anti")


def stored_key_lines(lines: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Upload lines whose normalised key equals a normalised stored key."""
    keys = stored.select(norm_key(key).alias("_k")).distinct()
    return (lines.withColumn("_k", norm_key(key)).join(keys, "_k", "left_semi")
            .select("file_name", "line_no", key))


def header_lines(uploads: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Lines whose key cell normalises to the key column's header, per upload table."""
    out = None
    for name, (df, key) in uploads.items():
        part = (df.filter(norm_key(key) == key.upper())
                .select(F.lit(name).alias("table_name"), "file_name", "line_no"))
        out = part if out is None else out.unionByName(part)
    return out


def bom_qty_check(lines: DataFrame) -> DataFrame:
    """Each BOM upload quantity parsed to six places, and whether it is a positive number."""
    qty = parse_decimal6("bom_qty")
    return lines.select("file_name", "line_no", qty.alias("qty"),
                        F.coalesce(qty > 0, F.lit(False)).alias("ok"))
