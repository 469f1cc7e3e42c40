"""Jobs that apply the planners' log of typed changes to the stored tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomwise.operators import changes as C
from bomwise.operators.orders import checked_overrides, override_orders
from bomwise.operators.purchases import assign_ids
from bomwise.plans import settings
from bomwise.session import scratch_dir
from bomwise.sources import read_stored
from bomwise.sources.sinks import write_table


def _changes(spark: SparkSession, tables_dir: str, action: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/planner_change.parquet").filter(F.col("action") == action)


def bom_quantity_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The BOM table with the planners' quantities."""
    edits = _changes(spark, tables_dir, "update").filter(F.col("table_name") == "bom_master")
    return C.edit_bom_quantities(read_stored(spark, tables_dir, "bom_master"), edits)


def substitute_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The substitute table with the planners' edits."""
    edits = _changes(spark, tables_dir, "update").filter(F.col("table_name") == "substitute_master")
    return C.edit_substitutes(read_stored(spark, tables_dir, "substitute_master"), edits)


def order_status_override(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """The order table with the planners' deliveries and statuses; entries that can't be used are written with their reason."""
    checked = checked_overrides(_changes(spark, tables_dir, "update").filter(F.col("table_name") == "as_order"))
    refused = checked.filter(F.col("reason").isNotNull()).select("change_no", "order_key", "reason")
    write_table(refused, f"{out_dir or scratch_dir(spark, 'order-overrides')}/refused")
    return override_orders(read_stored(spark, tables_dir, "as_order"), checked.filter(F.col("reason").isNull()), as_of)


def master_insert_changes(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Apply the planners' inserts, write the four enlarged tables, and report the outcome of every entry."""
    out = out_dir or scratch_dir(spark, "inserts")
    stored = {name: read_stored(spark, tables_dir, name) for name in ("product_master", "bom_master", "substitute_master", "as_order")}
    inserts = _changes(spark, tables_dir, "insert")

    def entries(name: str) -> DataFrame:
        return inserts.filter(F.col("table_name") == name)

    def written(name: str, checked: DataFrame) -> DataFrame:
        return spark.read.parquet(write_table(checked, f"{out}/entries/{name}"))

    products = stored["product_master"]
    new = {"product_master": written("product_master", C.insert_products(entries("product_master"), products,
                                                                        read_stored(spark, tables_dir, "plant_site"), as_of))}
    by_then = (products, new["product_master"])
    new["bom_master"] = written("bom_master", C.insert_bom_lines(entries("bom_master"), stored["bom_master"], *by_then, as_of))
    new["as_order"] = written("as_order", C.insert_orders(entries("as_order"), stored["as_order"], *by_then))
    new["substitute_master"] = written("substitute_master", C.insert_substitutes(entries("substitute_master"), stored["substitute_master"], as_of))
    for name, checked in new.items():
        rows = checked.filter(F.col("outcome") == C.INSERTED)
        if name == "substitute_master":
            rows = assign_ids(rows, stored[name], "sub_id", ["change_no"], "sub_id")
        write_table(stored[name].unionByName(rows.select(*stored[name].columns)), f"{out}/{name}")
    others = inserts.filter(~F.coalesce(F.col("table_name").isin(*new), F.lit(False)))
    report = others.select("change_no", "table_name", F.lit("unknown table").alias("outcome"))
    return reduce(DataFrame.unionByName, [checked.select("change_no", F.lit(name).alias("table_name"), "outcome") for name, checked in new.items()], report)


def master_delete_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the planners' deletes, write the five tables without the deleted rows, and report every request."""
    tables = {name: read_stored(spark, tables_dir, name) for name in C.DELETE_KEYS}
    out = out_dir or scratch_dir(spark, "deletes")
    write_table(C.delete_outcomes(_changes(spark, tables_dir, "delete"), tables), f"{out}/requests")
    requests = spark.read.parquet(f"{out}/requests")
    deleted = requests.filter(F.col("outcome") == "deleted")
    for name, table in tables.items():
        keys = deleted.filter(F.col("table_name") == name).select("k0", "k1")
        write_table(table.join(keys, (C.row_key(name, 0) == F.col("k0")) & (C.row_key(name, 1) == F.col("k1")), "left_anti"), f"{out}/{name}")
    return requests.select("change_no", "table_name", "outcome")
