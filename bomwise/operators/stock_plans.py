"""What to do with component stock: move it between sites, cover shortages with substitutes, see how long it lasts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomwise.functions import norm_key
from bomwise.functions.numbers import DEC38
from bomwise.operators.shortage import running_total_before
from bomwise.session import checkpoint_dir

PAIR = ["pkid", "plant_site"]


def _exact(value: Column | int) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast(DEC38)


def free_stock(snapshot: DataFrame, demand: DataFrame) -> DataFrame:
    """Stock that a site doesn't need itself, where there is any: ``free``."""
    left = _exact(F.col("pkid_qty") - F.coalesce("required_qty", _exact(0)))
    return (snapshot.select(*PAIR, "pkid_qty").join(demand.select(*PAIR, "required_qty"), PAIR, "left")
            .select(*PAIR, left.alias("free")).filter(F.col("free") > 0))


def site_transfers(shortages: DataFrame, free: DataFrame) -> DataFrame:
    """Which surplus to move where: the largest surpluses serve the largest shortages of a component.

    Both are lined up end to end; where a surplus lies beside a shortage, that
    length is moved. A component has one row per site at most on either side.
    """
    def lined_up(rows: DataFrame, qty: str, name: str) -> DataFrame:
        until = F.sum(qty).over(Window.partitionBy("pkid").orderBy(F.desc(qty), "plant_site"))
        return rows.select("pkid", F.col("plant_site").alias(f"{name}_site"), (until - F.col(qty)).alias(f"{name}_start"), until.alias(f"{name}_end"))

    both = lined_up(free, "free", "from").join(lined_up(shortages.filter(F.col("shortage_qty") > 0), "shortage_qty", "to"), "pkid")
    moved = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return both.select("pkid", "from_site", "to_site", _exact(moved).alias("move_qty")).filter(F.col("move_qty") > 0)


def stock_reach(orders: DataFrame, products: DataFrame, bom: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """How many days each component's stock lasts at the demand of the last 365 days, and when it was last needed.

    Whole ordered quantities count, whatever has been delivered; cancelled orders don't.
    """
    day, today = F.col("order_date"), F.lit(as_of).cast("date")
    in_year = (day >= F.date_sub(today, 365)) & (day < today)
    per_product = (orders.filter(~F.upper("order_status").eqNullSafe("CANCELLED")).groupBy(norm_key("pn").alias("pn"))
                   .agg(F.sum(F.when(in_year, F.col("order_qty"))).alias("_year"), F.max(F.when(day < today, day)).alias("_last")))
    needed = (per_product.join(products.select("pn", "plant_site"), "pn").join(bom, F.col("pn") == F.col("parent_pn"))
              .groupBy(F.col("child_pkid").alias("pkid"), "plant_site")
              .agg(F.sum(_exact(F.col("_year") * F.col("bom_qty"))).alias("_year"), F.max("_last").alias("last_order_date")))
    year = F.col("year_qty")
    return (snapshot.join(needed, PAIR, "left").withColumn("year_qty", _exact(F.coalesce("_year", _exact(0))))
            .select(*PAIR, "pkid_qty", "year_qty", "last_order_date",
                    F.when(year > 0, F.lit(365.0) * F.col("pkid_qty") / year.cast("double")).alias("days_left")))


def _served(wants: DataFrame, free: DataFrame, pairs: DataFrame) -> DataFrame:
    """One exchange: components ask their substitutes in turn for what they lack, which give in turn what they have.

    Afterwards each component is covered or one more of the substitutes that it asked is used up.
    """
    sides = wants.join(pairs, "pkid").join(free, ["substitute_pkid", "plant_site"])
    asking = running_total_before(sides, PAIR, ["substitute_pkid"], "free", "_offered")
    asking = asking.withColumn("_ask", _exact(F.least("free", F.col("lacking") - F.col("_offered")))).filter(F.col("_ask") > 0)
    giving = running_total_before(asking, ["substitute_pkid", "plant_site"], ["pkid"], "_ask", "_given")
    return (giving.select(*PAIR, "substitute_pkid", _exact(F.least("_ask", F.col("free") - F.col("_given"))).alias("use_qty"))
            .filter(F.col("use_qty") > 0).checkpoint(eager=True))


def cover_by_substitutes(shortages: DataFrame, free: DataFrame, substitutes: DataFrame) -> DataFrame:
    """Free stock of direct substitutes used for short components at the same site, urgent components first.

    Exchanges are repeated until no component that still lacks something has a
    substitute with free stock; only then do components that aren't urgent get
    their turn. There are at most as many exchanges as one component has substitutes.
    """
    checkpoint_dir(shortages.sparkSession)
    pairs = (substitutes.select(norm_key("child_pkid").alias("pkid"), norm_key("substitute_pkid").alias("substitute_pkid"))
             .filter("pkid <> substitute_pkid").distinct())
    short = (shortages.filter(F.col("shortage_qty") > 0).select(*PAIR, F.col("shortage_qty").alias("lacking"), "is_urgent")
             .join(pairs, "pkid", "left_semi").checkpoint(eager=True))
    free = (free.withColumnRenamed("pkid", "substitute_pkid").join(pairs, "substitute_pkid", "left_semi").checkpoint(eager=True))
    used = []

    def left_of(rows: DataFrame, key: list[str], qty: str) -> DataFrame:
        if not used:
            return rows
        taken = reduce(DataFrame.unionByName, used).groupBy(*key).agg(F.sum("use_qty").alias("_taken"))
        left = _exact(F.col(qty) - F.coalesce("_taken", _exact(0)))
        return rows.join(taken, key, "left").withColumn(qty, left).drop("_taken").filter(F.col(qty) > 0)

    for urgent in (True, False):
        turn = short.filter(F.col("is_urgent").eqNullSafe(True) == F.lit(urgent)).drop("is_urgent")
        while True:
            given = _served(left_of(turn, PAIR, "lacking"), left_of(free, ["substitute_pkid", "plant_site"], "free"), pairs)
            if given.isEmpty():
                break
            used.append(given)
    if not used:
        return short.select(*PAIR, F.lit("").alias("substitute_pkid"), F.col("lacking").alias("use_qty")).limit(0)
    return reduce(DataFrame.unionByName, used).groupBy(*PAIR, "substitute_pkid").agg(_exact(F.sum("use_qty")).alias("use_qty"))


def shortage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs of component and site whose shortage differs between two states, and what moved.

    A state has a row (``required_qty``, ``pkid_qty``) for each pair with demand or stock.
    """
    def state(rows: DataFrame, name: str) -> DataFrame:
        required, stock = _exact(F.coalesce("required_qty", _exact(0))), F.coalesce("pkid_qty", F.lit(0))
        return rows.select(*PAIR, required.alias(f"required_{name}"), stock.cast("bigint").alias(f"stock_{name}"))

    def filled(column: str) -> Column:
        return F.coalesce(column, F.lit(0))

    def shortage(name: str) -> Column:
        return _exact(F.greatest(filled(f"required_{name}") - filled(f"stock_{name}"), _exact(0))).alias(f"shortage_{name}")

    both = state(before, "before").join(state(after, "after"), PAIR, "full")
    change = (F.when(F.col("shortage_before") == 0, "new").when(F.col("shortage_after") == 0, "gone")
              .when(F.col("shortage_after") > F.col("shortage_before"), "larger").otherwise("smaller"))
    return (both.select(*PAIR, shortage("before"), shortage("after"),
                        _exact(filled("required_after") - filled("required_before")).alias("required_change"),
                        (filled("stock_after") - filled("stock_before")).cast("bigint").alias("stock_change"))
            .filter(F.col("shortage_before") != F.col("shortage_after")).withColumn("change", change))
