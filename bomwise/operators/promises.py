"""Which orders can be kept: component stock promised to all orders in one order of rank.

Orders of all products draw on the same components of their plant site, oldest
first. Most components have enough stock for every order, so only contested
ones (those that all orders together would exhaust) are put in order, spread
over ranges however many orders need one of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomwise.functions import norm_key
from bomwise.functions.numbers import DEC38
from bomwise.operators.purchases import eta_alert
from bomwise.operators.shortage import fold_before, running_total_before
from bomwise.session import checkpoint_dir

ORDER_KEY = ["order_key", "plant_site"]
RANK = ["order_date", "urgency", "order_key"]
NEEDS_A_TASK = 1_000_000


def ranked_orders(allocated: DataFrame, bom: DataFrame) -> DataFrame:
    """One row per order and site: its rank, what is left to build of each product, and whether any of it has a BOM.

    Rows that repeat an order are added up; the order takes the best rank among them.
    """
    parents = bom.select(F.col("parent_pn").alias("pn")).distinct().withColumn("_has_bom", F.lit(True))
    to_build = F.when(F.col("net_qty") > 0, F.struct("pn", "net_qty"))
    checkpoint_dir(allocated.sparkSession)
    return (allocated.join(parents, "pn", "left").groupBy(*ORDER_KEY)
            .agg(F.min("pn").alias("pn"), F.sum("net_qty").alias("net_qty"), F.min(F.struct("order_date", "urgency")).alias("_rank"),
                 F.coalesce(F.bool_or(F.col("_has_bom") & (F.col("net_qty") > 0)), F.lit(False)).alias("has_bom"),
                 F.collect_list(to_build).alias("to_build"))
            .select(*ORDER_KEY, "pn", "net_qty", "_rank.*", "has_bom", "to_build").checkpoint(eager=True))


def contested_components(orders: DataFrame, bom: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per product and site with orders to build: its ``components`` whose stock there doesn't cover all orders.

    ``_parts`` says over how many tasks the product's orders are spread, so that none makes many more than
    ``NEEDS_A_TASK`` needs, however many orders ask for one product.
    """
    lines = bom.groupBy(F.col("parent_pn").alias("_pn"), "child_pkid").agg(F.sum("bom_qty").alias("bom_qty"))
    per_product = (orders.select("plant_site", F.inline("to_build").alias("_pn", "_qty"))
                   .groupBy("_pn", "plant_site").agg(F.sum("_qty").alias("_qty"), F.count(F.lit(1)).alias("_orders")))
    site_lines = per_product.join(lines, "_pn")
    stock = snapshot.select(F.col("pkid").alias("child_pkid"), "plant_site", F.col("pkid_qty").alias("stock"))
    contested = (site_lines.groupBy("child_pkid", "plant_site").agg(F.sum(F.greatest(_need(), F.lit(0))).alias("_all"))
                 .join(stock, ["child_pkid", "plant_site"], "left").withColumn("stock", F.coalesce("stock", F.lit(0)))
                 .filter(F.col("_all") > F.col("stock")).drop("_all"))
    checkpoint_dir(orders.sparkSession)
    return (site_lines.join(contested, ["child_pkid", "plant_site"]).groupBy("_pn", "plant_site")
            .agg(F.collect_list(F.struct("child_pkid", "bom_qty", "stock")).alias("components"), F.first("_orders").alias("_orders"))
            .withColumn("_needs", F.col("_orders") * F.size("components"))
            .withColumn("_parts", F.ceil(F.col("_needs") / NEEDS_A_TASK).cast("int")).checkpoint(eager=True))


def _need() -> Column:
    return F.coalesce((F.col("_qty") * F.col("bom_qty")).cast(DEC38), F.lit(0).cast(DEC38))


def _tasks(needs: DataFrame, count: Column) -> int:
    """Over how many tasks to spread so many needs, so that none gets many more than ``NEEDS_A_TASK``."""
    return (needs.agg(count).first()[0] or 0) // NEEDS_A_TASK + needs.sparkSession.sparkContext.defaultParallelism


def order_needs(orders: DataFrame, components: DataFrame) -> DataFrame:
    """One row per product of an order and contested component of it, made in tasks of about equal size."""
    tasks = _tasks(components, F.sum("_needs"))
    # At most one row for each NEEDS_A_TASK needs, so this list is short.
    crowded = components.filter("_parts > 1").select("_pn", "plant_site", "_parts")
    key = ["_pn", "plant_site", "_part"]
    built = (orders.select(*ORDER_KEY, "order_date", "urgency", F.inline("to_build").alias("_pn", "_qty"))
             .join(F.broadcast(crowded), ["_pn", "plant_site"], "left")
             .withColumn("_part", F.pmod(F.xxhash64("order_key"), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts"))
    copies = components.select("_pn", "plant_site", "components", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    return (built.repartition(tasks, *key).join(copies.repartition(tasks, *key), key)
            .select(*ORDER_KEY, "order_date", "urgency", "_qty", F.inline("components"))
            .select("child_pkid", *ORDER_KEY, "order_date", "urgency", "stock", _need().alias("need")))


def contested_needs(orders: DataFrame, bom: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Needs of every order for components whose stock at the site doesn't cover all orders.

    Adds ``stock`` and ``earlier``, the needs of all orders ranked before this one.
    """
    components = contested_components(orders, bom, snapshot)
    # Only an order of several products can need a component more than once; the others have nothing to add up.
    several = F.size("to_build") > 1
    summed = (order_needs(orders.filter(several), components)
              .groupBy("child_pkid", *ORDER_KEY, "order_date", "urgency", "stock").agg(F.sum("need").cast(DEC38).alias("need")))
    needs = order_needs(orders.filter(~several), components).unionByName(summed)
    return running_total_before(needs, ["plant_site", "child_pkid"], RANK, "need", "earlier", _tasks(components, F.sum("_needs")))


def missing_components(needs: DataFrame) -> DataFrame:
    """Needs that, with those of earlier orders, exceed the stock; ``uncovered`` is the part beyond it."""
    beyond = F.col("need") + F.col("earlier") - F.col("stock")
    return needs.filter(beyond > 0).withColumn("uncovered", F.least(F.col("need"), beyond).cast(DEC38))


def promise_plan(orders: DataFrame, missing: DataFrame) -> DataFrame:
    """The outcome of every order: in stock, no bom, waiting or buildable, with its number of missing components."""
    counts = missing.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("missing_components"))
    outcome = (F.when(F.col("net_qty") == 0, "in stock").when(~F.col("has_bom"), "no bom")
               .when(F.col("missing_components") > 0, "waiting").otherwise("buildable"))
    return (orders.join(counts, ORDER_KEY, "left").withColumn("missing_components", F.coalesce("missing_components", F.lit(0)))
            .select(*ORDER_KEY, "pn", "net_qty", "missing_components", outcome.alias("outcome")))


def expected_supply(purchases: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Per component and arrival day: the quantity due by then, from purchase orders that are neither done nor late."""
    due = (purchases.filter((F.col("order_qty") > 0) & F.col("eta").isNotNull() & eta_alert(as_of, days).isin("imminent", "normal"))
           .groupBy(norm_key("pkid").alias("child_pkid"), "eta").agg(F.sum("order_qty").alias("_qty")))
    # One row per component and day by now, so even a common component has a short list.
    until = Window.partitionBy("child_pkid").orderBy("eta")
    return due.select("child_pkid", "eta", F.sum("_qty").over(until).cast(DEC38).alias("due"))


def ready_dates(orders: DataFrame, missing: DataFrame, supply: DataFrame) -> DataFrame:
    """For every waiting order, the day on which its last missing component arrives.

    What stock doesn't cover is served from purchase orders in order of rank,
    all sites together. A need is met on the first day by which as much is due
    as it and all needs before it ask for. As amounts due only grow, that is the
    earliest day among all amounts at or above what is asked.
    """
    checkpoint_dir(missing.sparkSession)
    # Cutting into ranges reads the needs twice, so they are worked out before.
    missing = missing.select("child_pkid", *ORDER_KEY, "order_date", "urgency", "uncovered").checkpoint(eager=True)
    tasks = _tasks(missing, F.count(F.lit(1)))
    queued = running_total_before(missing, ["child_pkid"], [*RANK, "plant_site"], "uncovered", "_before", tasks)
    asked = queued.select("child_pkid", *ORDER_KEY, (-(F.col("_before") + F.col("uncovered"))).cast(DEC38).alias("_down"),
                          F.lit(None).cast("date").alias("eta"))
    due = supply.select("child_pkid", F.lit("").alias("order_key"), F.lit("").alias("plant_site"), (-F.col("due")).cast(DEC38).alias("_down"), "eta")
    # From the largest amount down; of equal amounts, what is due comes first, as it serves what is asked.
    both = asked.unionByName(due).withColumn("_asked", F.col("eta").isNull())
    met = fold_before(both, ["child_pkid"], ["_down", "_asked", *ORDER_KEY], "eta", "met_on", F.min, F.least, tasks).filter("_asked")
    per_order = met.groupBy(*ORDER_KEY).agg(F.max("met_on").alias("_last"), F.count_if(F.col("met_on").isNull()).alias("unmet_components"))
    return (orders.join(per_order, ORDER_KEY)
            .select(*ORDER_KEY, "pn", F.when(F.col("unmet_components") == 0, F.col("_last")).alias("ready_date"), "unmet_components"))
