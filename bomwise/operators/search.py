"""Searches, listings and filter options of the planning screens.

Terms are SQL ``LIKE`` patterns placed inside ``%...%``: case-sensitive and
not escaped, so ``%`` and ``_`` in a term are wildcards. NULL columns never
match. Listings without a term show the first rows by key (a top-k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomwise.functions import norm_key, with_global_rank


def _contains(cols: Sequence[str], term: str) -> Column:
    pattern = f"%{term}%"
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(F.col(c).like(pattern), F.lit(False))
    return out


def search_products(products: DataFrame, term: str | None) -> DataFrame:
    """Products whose pn, part_name, customer or plant_site contains the term; all without one."""
    if not term:
        return products
    return products.filter(_contains(["pn", "part_name", "customer", "plant_site"], term))


def search_bom(bom: DataFrame, term: str | None, cap: int = 100) -> DataFrame:
    """BOM lines whose parent_pn contains the term; without one the first ``cap`` by key."""
    if not term:
        return bom.orderBy("parent_pn", "child_pkid").limit(cap)
    return bom.filter(_contains(["parent_pn"], term))


def search_substitutes(substitutes: DataFrame, term: str | None, cap: int = 100) -> DataFrame:
    """Substitute rows whose child or substitute pkid contains the term; else the first ``cap`` by id."""
    if not term:
        return substitutes.orderBy("sub_id").limit(cap)
    return substitutes.filter(_contains(["child_pkid", "substitute_pkid"], term))


def lookup(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose key occurs in ``keys`` (a semi-join; repeated keys give one row)."""
    return table.join(keys.select(*on), list(on), "left_semi")


def filter_options(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sorted distinct customers (as stored) and normalised stock sites, with their position.

    The two lists are ranked as one, over ranges of values, and each then
    counts from its own first position.
    """
    customers = products.select(F.lit("customer").alias("kind"), F.col("customer").alias("value"))
    sites = inventory.select(F.lit("site").alias("kind"), norm_key("plant_site").alias("value"))
    values = customers.unionByName(sites).dropna().distinct()
    ranked = with_global_rank(values, ["kind", "value"], "_rank")
    first = ranked.groupBy("kind").agg(F.min("_rank").alias("_first"))
    return ranked.join(first, "kind").select("kind", "value", (F.col("_rank") - F.col("_first") + 1).alias("pos"))


def products_without_bom(products: DataFrame, bom: DataFrame, customers: Sequence[str] | None = None,
                         sites: Sequence[str] | None = None) -> DataFrame:
    """Products that are no BOM's parent (keys compared normalised); filters by exact customer/site."""
    out = products
    if customers is not None:
        out = out.filter(F.col("customer").isin(list(customers))) if customers else out.limit(0)
    if sites is not None:
        out = out.filter(F.col("plant_site").isin(list(sites))) if sites else out.limit(0)
    parents = bom.select(norm_key("parent_pn").alias("_p")).distinct()
    return (out.withColumn("_p", norm_key("pn")).join(parents, "_p", "left_anti")
            .select("pn", "part_name", "customer", "plant_site"))


def preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` first lines of each file with the file's total line count.

    Per-file counts are an aggregate. The first lines come from a row number
    per file filtered to ``n``; Spark plans that as a group limit applied
    before the shuffle too, so at most ``n`` rows per file and map task move.
    """
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("total_lines"))
    first = (lines.select("file_name", "line_no")
             .withColumn("_r", F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")))
             .filter(F.col("_r") <= n).drop("_r"))
    return first.join(totals, "file_name")
