"""Shortage analysis: from open orders to short components, R1, R2 and R3.

The run nets each product's open orders against its finished after-sales stock
first in, first out, explodes what is left through one level of the bill of
materials, and compares the component demand with the stock of the latest
snapshot at the same plant site.

Scale notes. Orders are the large input. Their demand is linear in the net
quantity, so every component-level aggregate is computed from orders first
summed per product (and per report grain), never from the order x BOM fan-out;
only :func:`explode_bom` materialises the fan-out, for callers that want it.
The running sum of the allocation is built over ranges of orders, so a product
(or one busy day of it) that holds a large share of all orders spreads over many tasks.
Joins are plain equi-joins; adaptive execution chooses broadcast (behind its
size threshold), sort-merge, or splits a skewed key at run time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomwise.functions import norm_key, with_global_rank
from bomwise.functions.numbers import DEC6, DEC38
from bomwise.schemas import AS_LOCATIONS, NO_STOCK_TEXT
from bomwise.session import checkpoint_dir


def _zero_dec() -> Column:
    return F.lit(0).cast(DEC38)


# ---------------------------------------------------------------- inputs (A1-A4)

def select_scope(orders: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    """Orders whose upper-cased status is one of ``statuses``; pn normalised.

    ``None`` keeps every status, an empty list keeps nothing.
    """
    scoped = orders.withColumn("pn", norm_key("pn"))
    if statuses is None:
        return scoped
    wanted = sorted({s.upper() for s in statuses})
    if not wanted:
        return scoped.limit(0)
    return scoped.filter(F.upper("order_status").isin(wanted))


def normalize_products(products: DataFrame, customers: Sequence[str] | None = None) -> DataFrame:
    """Products with pn and plant_site normalised, optionally kept by exact customer."""
    out = products.select(norm_key("pn").alias("pn"), norm_key("plant_site").alias("plant_site"),
                          "customer", "part_name", "car_type")
    if customers is None:
        return out
    if not customers:
        return out.limit(0)
    return out.filter(F.col("customer").isin(list(customers)))


def normalize_bom(bom: DataFrame) -> DataFrame:
    """BOM lines with normalised keys and the quantity as an exact six-place decimal."""
    return bom.select(norm_key("parent_pn").alias("parent_pn"),
                      norm_key("child_pkid").alias("child_pkid"),
                      F.col("bom_qty").try_cast(DEC6).alias("bom_qty"),
                      F.col("bom_qty").cast("double").alias("bom_qty_double"))


def latest_snapshot_date(inventory: DataFrame):
    """The single greatest snapshot date of the whole stock table (a one-row result)."""
    return inventory.agg(F.max("snapshot_date")).first()[0]


def latest_date_and_sites(inventory: DataFrame):
    """The latest snapshot date and its normalised sites (sorted by name).

    Sites are read from the latest date alone, so the rest of the history is
    touched for its dates only. One row per site reaches the driver.
    """
    latest = latest_snapshot_date(inventory)
    if latest is None:
        return None, []
    sites = inventory.filter(F.col("snapshot_date") == F.lit(latest)).select(norm_key("plant_site").alias("site")).distinct()
    return latest, sorted(row["site"] for row in sites.dropna().collect())


def latest_snapshot(inventory: DataFrame, snapshot_date=None) -> DataFrame:
    """Stock on the latest snapshot date, keys normalised and summed per (pkid, plant_site).

    The date is a literal in the filter so it reaches the Parquet scan (and
    prunes partitions when the table is partitioned by date).
    """
    if snapshot_date is None:
        snapshot_date = latest_snapshot_date(inventory)
    spark = inventory.sparkSession
    if snapshot_date is None:
        return spark.createDataFrame([], "pkid string, plant_site string, snapshot_date date, pkid_qty bigint")
    return (inventory.filter(F.col("snapshot_date") == F.lit(snapshot_date))
            .select(norm_key("pkid").alias("pkid"), norm_key("plant_site").alias("plant_site"),
                    "snapshot_date", "pkid_qty")
            .groupBy("pkid", "plant_site")
            .agg(F.first("snapshot_date").alias("snapshot_date"),
                 F.sum("pkid_qty").cast("bigint").alias("pkid_qty")))


def as_location_sums(as_inventory: DataFrame) -> DataFrame:
    """Finished stock per normalised pn and location label."""
    return (as_inventory.select(norm_key("pn").alias("pn"), "location", "qty")
            .groupBy("pn", "location").agg(F.sum("qty").cast("bigint").alias("qty")))


def as_stock_totals(as_inventory: DataFrame) -> DataFrame:
    """Per normalised pn: qty by location (map) and ``as_total`` over all locations."""
    sums = as_location_sums(as_inventory)
    return (sums.groupBy("pn")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("location", "qty"))))
                 .alias("by_location"),
                 F.sum("qty").cast("bigint").alias("as_total")))


def as_location_columns(as_inventory: DataFrame) -> DataFrame:
    """Per normalised pn: one column per known location (0 when absent) and the total.

    Conditional sums instead of ``pivot``: one aggregation with a map-side
    partial step and a fixed column list.
    """
    rows = as_inventory.select(norm_key("pn").alias("pn"), "location", "qty")
    aggs = [F.coalesce(F.sum(F.when(F.col("location") == label, F.col("qty"))), F.lit(0))
            .cast("bigint").alias(col) for label, col in AS_LOCATIONS]
    return rows.groupBy("pn").agg(*aggs, F.sum("qty").cast("bigint").alias("as_total"))


def open_demand(scope: DataFrame, products: DataFrame) -> DataFrame:
    """In-scope orders joined to their products; ``remaining_qty`` still to deliver."""
    return (scope.join(products, "pn", "inner")
            .withColumn("remaining_qty",
                        F.greatest(F.col("order_qty") - F.col("delivered_qty"), F.lit(0)).cast("bigint")))


# ---------------------------------------------------------------- allocation (A5)

def _urgency_rank(flag: Column) -> Column:
    return F.when(flag == "Y", 0).when(flag == "N", 1).otherwise(2)


def fold_before(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str,
                fold: Callable, join: Callable, ranges: int | None = None) -> DataFrame:
    """``out`` = ``fold`` of ``value`` over the rows before this one in its group, in ``order``.

    Rows are range-partitioned by group and order, so a group of any size
    spreads over as many tasks as it fills. Each range is folded on its own;
    ``join`` then adds what the group's earlier ranges give (one row per group
    and range). A reliable checkpoint pins the ranges for both steps.

    Adaptive execution chooses the ranges by their compressed bytes. Many alike
    rows take few of those, but much memory when they are sorted; callers that
    know about how many rows there are give the number of ``ranges`` instead.
    """
    checkpoint_dir(df.sparkSession)
    cut = df.repartitionByRange(ranges, *group, *order) if ranges else df.repartitionByRange(*group, *order)
    ranged = cut.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    own = ["_range", *group]
    prior_ranges = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*own).agg(fold(value).alias("_total"))
               .select(*own, fold("_total").over(prior_ranges).alias("_before_range")))
    prior_rows = Window.partitionBy(*own).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    dealt = ranged.repartition(ranges, *own) if ranges else ranged
    inside = dealt.withColumn("_before_row", fold(value).over(prior_rows))
    return (inside.join(offsets, own)
            .withColumn(out, join(F.col("_before_range"), F.col("_before_row")).cast(df.schema[value].dataType))
            .drop("_range", "_before_range", "_before_row"))


def running_total_before(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str,
                         ranges: int | None = None) -> DataFrame:
    """``out`` = sum of ``value`` over the rows before this one in its group, 0 for the first."""
    return fold_before(df, group, order, value, out, F.sum,
                       lambda earlier, rows: F.coalesce(earlier, F.lit(0)) + F.coalesce(rows, F.lit(0)), ranges)


def allocate_fifo(demand: DataFrame, as_totals: DataFrame) -> DataFrame:
    """Deduct each pn's after-sales stock from its orders, oldest first.

    Order: order_date, then flag Y before N before anything else, then
    order_key (further product columns only break ties between copies of one
    order). ``deducted_qty = min(remaining, max(0, as_total - earlier))``, 0
    when the pn has no positive stock; ``net_qty = remaining - deducted``. The
    flag comes back with NULL as ``N``; ``urgency`` keeps its place in the order.
    Only orders of products with stock are put in order; the others pass by.
    """
    totals = as_totals.select("pn", "as_total")
    demand = demand.withColumn("urgency", _urgency_rank(F.col("urgent_flag")))
    order = ["order_date", "urgency", "order_key", "plant_site", "customer", "part_name", "car_type"]
    ranked = running_total_before(demand.join(totals.filter(F.col("as_total") > 0), "pn"), ["pn"], order, "remaining_qty",
                                  "_earlier")
    deducted = F.least(F.col("remaining_qty"), F.greatest(F.lit(0), F.col("as_total") - F.col("_earlier")))
    others = (demand.join(totals, "pn", "left").withColumn("as_total", F.coalesce("as_total", F.lit(0)).cast("bigint"))
              .filter(F.col("as_total") <= 0).withColumn("deducted_qty", F.lit(0).cast("bigint")))
    return (ranked.withColumn("deducted_qty", deducted.cast("bigint")).drop("_earlier").unionByName(others)
            .withColumn("net_qty", (F.col("remaining_qty") - F.col("deducted_qty")).cast("bigint"))
            .withColumn("urgent_flag", F.coalesce("urgent_flag", F.lit("N"))))


# ---------------------------------------------------------------- explosion (A6-A9)

def explode_bom(allocated: DataFrame, bom: DataFrame) -> DataFrame:
    """One row per (order still to build, BOM line of its product); ``required_qty`` exact."""
    return (allocated.filter(F.col("net_qty") > 0)
            .join(bom, F.col("pn") == F.col("parent_pn"), "inner")
            .select("order_key", "pn", "child_pkid", "plant_site", "urgent_flag", "net_qty", "bom_qty",
                    (F.col("net_qty") * F.col("bom_qty")).cast(DEC38).alias("required_qty")))


def _net_per_product(summary: DataFrame) -> DataFrame:
    """Net quantity and urgency per (pn, plant_site): the linear summary of the fan-out.

    Built from the R1-grain order summary: the flag is part of its grain, so
    a summary line with flag ``Y`` and a positive net holds an urgent order
    still to build, and vice versa.
    """
    return (summary.filter(F.col("total_net_qty") > 0)
            .groupBy("pn", "plant_site")
            .agg(F.sum("total_net_qty").cast("bigint").alias("net_qty"),
                 F.bool_or(F.col("urgent_flag") == "Y").alias("has_urgent")))


def component_demand_and_urgency(summary: DataFrame, bom: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Required quantity per (component, site) with the component's urgency, and urgency per component.

    Equal to aggregating :func:`explode_bom` (``sum(net_i) * q = sum(net_i * q)``
    exactly in decimals), but joins one row per product and site instead of
    one per order; ``summary`` is :func:`order_summary` of the allocation.
    """
    per_product = _net_per_product(summary)
    lines = per_product.join(bom, F.col("pn") == F.col("parent_pn"), "inner")
    per_site = (lines.groupBy(F.col("child_pkid").alias("pkid"), "plant_site")
                .agg(F.sum((F.col("net_qty") * F.col("bom_qty")).cast(DEC38)).cast(DEC38).alias("required_qty"),
                     F.bool_or("has_urgent").alias("_site_urgent")))
    demand = (per_site.withColumn("is_urgent", F.bool_or("_site_urgent").over(Window.partitionBy("pkid")))
              .drop("_site_urgent"))
    urgent = demand.groupBy("pkid").agg(F.bool_or("is_urgent").alias("is_urgent"))
    return demand, urgent


def net_shortage(demand: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Demand against stock at the same site; ``shortage_qty = max(required - stock, 0)``."""
    stock = snapshot.select("pkid", "plant_site", F.col("pkid_qty").alias("stock_qty"))
    shortage = F.greatest(F.col("required_qty") - F.col("stock_qty"), _zero_dec()).cast(DEC38)
    return (demand.join(stock, ["pkid", "plant_site"], "left")
            .withColumn("stock_qty", F.coalesce("stock_qty", F.lit(0)).cast("bigint"))
            .withColumn("shortage_qty", shortage)
            .withColumn("is_short", F.col("shortage_qty") > 0)
            .select("pkid", "plant_site", "required_qty", "stock_qty", "shortage_qty", "is_short", "is_urgent"))


# ---------------------------------------------------------------- R1 (A10-A12)

R1_GRAIN = ["urgent_flag", "customer", "plant_site", "order_status", "car_type", "part_name", "pn"]


def order_summary(allocated: DataFrame) -> DataFrame:
    """Sums per report line; a NULL car_type is a group of its own."""
    return (allocated.groupBy(*R1_GRAIN)
            .agg(F.sum("order_qty").cast("bigint").alias("total_order_qty"),
                 F.sum("delivered_qty").cast("bigint").alias("total_delivered_qty"),
                 F.sum("net_qty").cast("bigint").alias("total_net_qty"),
                 F.sum("deducted_qty").cast("bigint").alias("total_deducted_qty"),
                 F.max("as_total").cast("bigint").alias("as_total")))


SHORT_GRAIN = ["customer", "plant_site", "order_status", "pn"]


def short_components(summary: DataFrame, bom: DataFrame, shortage: DataFrame) -> DataFrame:
    """Per (customer, site, status, pn) with exploded rows: its distinct short components.

    A group has exploded rows when one of its summary lines has a positive
    net quantity (net is never negative).
    """
    groups = summary.filter(F.col("total_net_qty") > 0).select(*SHORT_GRAIN).distinct()
    short = shortage.filter("is_short").select(F.col("pkid").alias("child_pkid"), "plant_site",
                                               F.lit(True).alias("_short"))
    lines = (groups.join(bom, F.col("pn") == F.col("parent_pn"), "inner")
             .join(short, ["child_pkid", "plant_site"], "left"))
    listed = F.array_sort(F.collect_set(F.when(F.col("_short"), F.col("child_pkid"))))
    return (lines.groupBy(*SHORT_GRAIN).agg(listed.alias("_list"))
            .select(*SHORT_GRAIN, F.size("_list").cast("bigint").alias("short_pkid_count"),
                    F.array_join("_list", ", ").alias("short_pkids")))


R1_COLUMNS = ["urgent_flag", "customer", "plant_site", "car_type", "part_name", "pn", "order_status",
              "total_order_qty", "total_delivered_qty", *[c for _, c in AS_LOCATIONS],
              "net_remaining_qty", "short_pkid_count", "short_pkids"]


def product_shortage_report(summary: DataFrame, shorts: DataFrame, locations: DataFrame) -> DataFrame:
    """R1: every report line with location stock and the components that block it."""
    loc_cols = [c for _, c in AS_LOCATIONS]
    joined = (summary.join(shorts, SHORT_GRAIN, "left")
              .join(locations.select("pn", *loc_cols), "pn", "left"))
    net = F.col("total_net_qty")
    count = F.when(net == 0, F.lit(0).cast("bigint")).otherwise(F.col("short_pkid_count"))
    text = F.when(net == 0, F.lit("")).otherwise(F.col("short_pkids"))
    return joined.select(
        "urgent_flag", "customer", "plant_site", "car_type", "part_name", "pn", "order_status",
        "total_order_qty", "total_delivered_qty",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in loc_cols],
        net.alias("net_remaining_qty"), count.cast("bigint").alias("short_pkid_count"),
        text.alias("short_pkids"))


# ---------------------------------------------------------------- R2 (A13-A17)

def site_demand_matrix(demand: DataFrame, sites: Sequence[str]) -> DataFrame:
    """One row per demanded component, ``req_<site>`` for each snapshot site (0 if none)."""
    aggs = [F.coalesce(F.sum(F.when(F.col("plant_site") == s, F.col("required_qty"))), _zero_dec())
            .cast(DEC38).alias(f"req_{s}") for s in sites]
    if not aggs:
        return demand.select("pkid").distinct()
    return demand.groupBy("pkid").agg(*aggs)


def site_stock_matrix(snapshot: DataFrame, demand: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Stock of each demanded component at every snapshot site, and its total."""
    demanded = demand.select("pkid").distinct()
    rows = snapshot.join(demanded, "pkid", "left_semi")
    aggs = [F.coalesce(F.sum(F.when(F.col("plant_site") == s, F.col("pkid_qty"))), F.lit(0))
            .cast("bigint").alias(f"stock_{s}") for s in sites]
    stock = rows.groupBy("pkid").agg(*aggs, F.sum("pkid_qty").cast("bigint").alias("total_stock"))
    filled = [F.coalesce(F.col(f"stock_{s}"), F.lit(0)).cast("bigint").alias(f"stock_{s}") for s in sites]
    return (demanded.join(stock, "pkid", "left")
            .select("pkid", *filled, F.coalesce("total_stock", F.lit(0)).cast("bigint").alias("total_stock")))


def component_totals(shortage: DataFrame) -> DataFrame:
    """Per component: total requirement and shortage over all sites, urgency, short sites."""
    sites = F.array_sort(F.collect_list(F.when(F.col("shortage_qty") > 0, F.col("plant_site"))))
    return (shortage.groupBy("pkid")
            .agg(F.sum("required_qty").cast(DEC38).alias("total_required"),
                 F.sum("shortage_qty").cast(DEC38).alias("total_shortage"),
                 F.bool_or("is_urgent").alias("is_urgent"),
                 F.array_join(sites, ", ").alias("shortage_sites")))


def substitute_availability(substitutes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per component: its substitutes in sub_id order, their descriptions and stock by site.

    Stock text is built once per substitute part (``SITE: qty`` by site), then
    attached to each substitute row; a part without snapshot rows prints the
    no-stock text.
    """
    stock_text = (snapshot.groupBy(F.col("pkid").alias("substitute_pkid"))
                  .agg(F.array_sort(F.collect_list(F.struct("plant_site", "pkid_qty"))).alias("_s"))
                  .select("substitute_pkid",
                          F.array_join(F.transform("_s", lambda x: F.concat(x["plant_site"], F.lit(": "),
                                                                            x["pkid_qty"].cast("string"))),
                                       ", ").alias("stock_text")))
    subs = substitutes.select("sub_id", norm_key("child_pkid").alias("pkid"),
                              norm_key("substitute_pkid").alias("substitute_pkid"), "description")
    rows = (subs.join(stock_text, "substitute_pkid", "left")
            .withColumn("stock_text", F.coalesce("stock_text", F.lit(NO_STOCK_TEXT))))
    listed = F.array_sort(F.collect_list(F.struct("sub_id", "substitute_pkid", "description", "stock_text")))
    return (rows.groupBy("pkid").agg(listed.alias("_l"))
            .select("pkid",
                    F.array_join(F.transform("_l", lambda x: x["substitute_pkid"]), ", ").alias("substitutes"),
                    F.array_join(F.transform("_l", lambda x: x["description"]), ", ")
                    .alias("substitute_descriptions"),
                    F.array_join(F.transform("_l", lambda x: x["stock_text"]), " | ").alias("substitute_stock")))


def r2_columns(sites: Sequence[str]) -> list[str]:
    return (["is_urgent", "pkid", "shortage_sites", "total_required", "total_stock", "total_shortage"]
            + [f"req_{s}" for s in sites] + [f"stock_{s}" for s in sites]
            + ["substitutes", "substitute_descriptions", "substitute_stock"])


def component_shortage_report(totals: DataFrame, demand_matrix: DataFrame, stock_matrix: DataFrame,
                              substitutes: DataFrame, sites: Sequence[str]) -> DataFrame:
    """R2: every component short at some site, with per-site demand and stock and substitutes."""
    short = totals.filter(F.col("total_shortage") > 0)
    joined = (short.join(demand_matrix, "pkid", "left").join(stock_matrix, "pkid", "left")
              .join(substitutes, "pkid", "left"))
    out = []
    for c in r2_columns(sites):
        if c.startswith("req_"):
            out.append(F.coalesce(F.col(c), _zero_dec()).cast(DEC38).alias(c))
        elif c.startswith("stock_") or c == "total_stock":
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# ---------------------------------------------------------------- R3 (A18)

def producible_report(products: DataFrame, bom: DataFrame, snapshot: DataFrame) -> DataFrame:
    """R3: units of each product buildable from stock at its own site, largest first.

    Per BOM line ``floor(stock / bom_qty)`` in exact arithmetic (integer
    division of the six-place scaled values); the product's result is the
    minimum, with the limiting component (ties to the smallest pkid).
    """
    stock = snapshot.select(F.col("pkid").alias("child_pkid"), "plant_site", F.col("pkid_qty").alias("stock"))
    lines = (products.join(bom, F.col("pn") == F.col("parent_pn"), "inner")
             .join(stock, ["child_pkid", "plant_site"], "left")
             .withColumn("stock", F.coalesce("stock", F.lit(0)).cast("bigint")))
    lines = (lines.withColumn("_q", (F.col("bom_qty") * F.lit(1000000)).cast("decimal(38,0)"))
             .withColumn("_s", (F.col("stock").cast("decimal(38,0)") * F.lit(1000000)).cast("decimal(38,0)")))
    units = F.when(F.col("bom_qty") <= 0, F.lit(0).cast("bigint")).otherwise(F.expr("_s div _q"))
    status = F.concat(F.col("child_pkid"), F.lit(": "), F.col("stock").cast("string"), F.lit("/"),
                      F.col("bom_qty_double").cast("string"))
    per_line = lines.select("pn", "part_name", "customer", "plant_site", "child_pkid",
                            units.alias("units"), status.alias("status"))
    grouped = (per_line.groupBy("pn", "plant_site", "part_name", "customer")
               .agg(F.min(F.struct("units", "child_pkid")).alias("_lim"),
                    F.array_sort(F.collect_list(F.struct("child_pkid", "status"))).alias("_st"))
               .select("pn", "part_name", "customer", "plant_site",
                       F.col("_lim.units").alias("producible_qty"),
                       F.col("_lim.child_pkid").alias("limiting_pkid"),
                       F.array_join(F.transform("_st", lambda x: x["status"]), " | ").alias("component_status"))
               .filter(F.col("producible_qty") > 0))
    ranked = with_global_rank(grouped, [F.col("producible_qty").desc(), F.col("pn"), F.col("plant_site"),
                                        F.col("part_name"), F.col("customer")], "rank")
    return ranked.select("pn", "part_name", "customer", "plant_site", "producible_qty", "limiting_pkid",
                         "component_status", "rank")
