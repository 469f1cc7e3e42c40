"""Validated loads of master-data uploads: products, BOM lines, substitutes, sites.

Each load returns ``(accepted, rejected)``: the rows to append, in the stored
table's layout, and every rejected line with its reason (first failing rule
wins). ``accepted + rejected (+ header lines, where they are dropped) = lines``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomwise.functions import blank_to_null, is_blank, norm_key, parse_decimal6
from bomwise.operators.validate import any_blank, first_failure, known_keys, missing_columns, repeated_keys
from bomwise.sources.sinks import written

ALREADY_STORED = "already stored"
REPEATED_KEY = "repeated key"


def _position() -> Column:
    return F.struct("file_name", "line_no")


def with_repeats(checked: DataFrame, keys: list[str], keep: str) -> DataFrame:
    """Resolve repeated keys among lines that passed every other rule (see ``repeated_keys``)."""
    pos = checked.withColumn("_pos", _position())
    flagged = repeated_keys(pos, [], keys, F.col("reason").isNull(), keep=keep, order="_pos")
    return (flagged.withColumn("reason", F.when(F.col("_repeated"), F.lit(REPEATED_KEY)).otherwise(F.col("reason")))
            .drop("_pos", "_repeated"))


def _split(checked: DataFrame, accepted_cols: list[Column]) -> tuple[DataFrame, DataFrame]:
    """The accepted and the rejected lines; the checked lines are written once, so that the checks don't run for each."""
    checked = written(checked, "checked-lines")
    accepted = checked.filter(F.col("reason").isNull()).select(*accepted_cols)
    rejected = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return accepted, rejected


def site_codes(sites: DataFrame) -> DataFrame:
    """Normalised registered site codes."""
    return sites.select(norm_key("site_code").alias("site_code")).dropna().distinct()


def load_products(lines: DataFrame, products: DataFrame, sites: DataFrame, as_of: dt.date,
                  sites_registered: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """Check a product file and return the new products and the rejected lines.

    Rules: missing value; unknown site (skipped when no site is registered;
    looked up unless ``sites_registered`` says so); header row; already stored; repeated key
    (the first accepted line of a pn wins).
    """
    if sites_registered is None:
        sites_registered = not sites.isEmpty()
    norm = lines.withColumns({c: norm_key(c) for c in ("pn", "part_name", "customer", "plant_site")})
    norm = known_keys(norm, "plant_site", site_codes(sites), "site_code", "_site_ok")
    norm = known_keys(norm, "pn", products.select(norm_key("pn").alias("pn")), "pn", "_stored")
    site_rule = ~F.col("_site_ok") if sites_registered else F.lit(False)
    reason = first_failure([
        ("missing value", any_blank(["pn", "part_name", "customer", "plant_site"])),
        ("unknown site", site_rule),
        ("header row", F.col("pn") == "PN"),
        (ALREADY_STORED, F.col("_stored")),
    ])
    checked = with_repeats(norm.withColumn("reason", reason), ["pn"], keep="first")
    return _split(checked, ["pn", "part_name",
                            F.when(is_blank("car_type"), F.lit(None).cast("string"))
                            .otherwise(F.col("car_type")).alias("car_type"),
                            "customer", "plant_site", F.lit(as_of).cast("date").alias("reg_date")])


def load_bom(lines: DataFrame, bom: DataFrame, products: DataFrame,
             as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Check a BOM file and return new BOM lines and rejected lines (header lines dropped).

    Rules: missing value; bad quantity (not a number, or not > 0 once rounded
    to six places); unknown parent; already stored (the normalised pair);
    repeated key (first accepted line of a pair wins). Stored quantities are
    never changed.
    """
    norm = (lines.withColumns({c: norm_key(c) for c in ("parent_pn", "child_pkid")})
            .filter(~F.col("parent_pn").eqNullSafe(F.lit("PARENT_PN")))
            .withColumn("_qty", parse_decimal6("bom_qty")))
    norm = known_keys(norm, "parent_pn", products.select(norm_key("pn").alias("pn")), "pn", "_parent_ok")
    stored_pairs = (bom.select(norm_key("parent_pn").alias("_sp"), norm_key("child_pkid").alias("_sc"))
                    .distinct().withColumn("_stored", F.lit(True)))
    norm = (norm.join(stored_pairs, (F.col("parent_pn") == F.col("_sp")) & (F.col("child_pkid") == F.col("_sc")),
                      "left")
            .withColumn("_stored", F.coalesce("_stored", F.lit(False))).drop("_sp", "_sc"))
    reason = first_failure([
        ("missing value", any_blank(["parent_pn", "child_pkid", "bom_qty"])),
        ("bad quantity", F.col("_qty").isNull() | (F.col("_qty") <= 0)),
        ("unknown parent", ~F.col("_parent_ok")),
        (ALREADY_STORED, F.col("_stored")),
    ])
    checked = with_repeats(norm.withColumn("reason", reason), ["parent_pn", "child_pkid"], keep="first")
    return _split(checked, ["parent_pn", "child_pkid", F.col("_qty").alias("bom_qty"),
                            F.lit(as_of).cast("date").alias("created_at")])


SUBSTITUTE_TEXT = ["description", "child_pkid_name", "substitute_pkid_name"]


def substitute_match_key(df: DataFrame) -> Column:
    """The exact-repeat key of a substitute row: normalised part numbers and the
    three texts with NULL taken as ''."""
    return F.struct(norm_key("child_pkid").alias("c"), norm_key("substitute_pkid").alias("s"),
                    *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SUBSTITUTE_TEXT])


def exact_duplicates(substitutes: DataFrame) -> DataFrame:
    """Rows repeating a row with a smaller sub_id on all five compared fields.

    The first id per key comes from a grouped ``min`` (combined map-side),
    so a pair repeated many times never gathers in one window partition.
    """
    keyed = substitutes.withColumn("_k", substitute_match_key(substitutes))
    first = keyed.groupBy("_k").agg(F.min("sub_id").alias("first_sub_id"))
    return (keyed.join(first, "_k").filter(F.col("sub_id") > F.col("first_sub_id"))
            .select("sub_id", "first_sub_id"))


def load_substitutes(lines: DataFrame, substitutes: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Check a substitute file: missing value, header row, exact repeat of a stored row.

    Repeats inside the file are kept. A file may lack the optional texts; they
    are then NULL. Accepted rows still need ids (``assign_ids``).
    """
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in SUBSTITUTE_TEXT if c not in lines.columns})
    norm = lines.withColumns({"child_pkid": norm_key("child_pkid"), "substitute_pkid": norm_key("substitute_pkid")})
    stored = (substitutes.select(substitute_match_key(substitutes).alias("_k")).distinct()
              .withColumn("_stored", F.lit(True)))
    keyed = (norm.withColumn("_k", substitute_match_key(norm)).join(stored, "_k", "left")
             .withColumn("_stored", F.coalesce("_stored", F.lit(False))))
    reason = first_failure([
        ("missing value", any_blank(["child_pkid", "substitute_pkid"])),
        ("header row", F.col("child_pkid") == "CHILD_PKID"),
        ("exact duplicate", F.col("_stored")),
    ])
    checked = keyed.withColumn("reason", reason)
    return _split(checked, ["file_name", "line_no", "child_pkid", "child_pkid_name", "substitute_pkid",
                            "substitute_pkid_name", "description", F.lit(as_of).cast("date").alias("reg_date")])


HEADER_SITE_CODES = ("SITE_CODE", "SITE CODE")


def load_sites(lines: DataFrame, sites: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Register sites not yet registered; the first line of a code wins.

    Refuses empty and header-like codes; empty optional fields become NULL.
    """
    norm = lines.withColumn("site_code", norm_key("site_code"))
    norm = known_keys(norm, "site_code", site_codes(sites), "site_code", "_known")
    reason = first_failure([
        ("missing value", is_blank("site_code")),
        ("header row", F.col("site_code").isin(*HEADER_SITE_CODES)),
        ("already registered", F.col("_known")),
    ])
    checked = with_repeats(norm.withColumn("reason", reason), ["site_code"], keep="first")
    return _split(checked, ["site_code", blank_to_null("site_name").alias("site_name"),
                            blank_to_null("region").alias("region"),
                            F.lit(as_of).cast("date").alias("created_at")])


def required_value_report(lines: DataFrame, cols: list[str]) -> DataFrame:
    """Lines with NULL or blank required cells, and which ones."""
    return (lines.withColumn("missing", missing_columns(cols)).filter(F.col("missing").isNotNull())
            .select("file_name", "line_no", "missing"))
