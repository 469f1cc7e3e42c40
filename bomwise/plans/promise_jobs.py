"""Jobs that tell planners which orders can be kept and what to do about short components."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bomwise.operators import promises as P
from bomwise.operators import shortage as S
from bomwise.operators import stock_plans as SP
from bomwise.operators.planning import ShortageRun, plan_shortage
from bomwise.plans import settings
from bomwise.plans.concurrency import run_side_by_side
from bomwise.plans.upload_jobs import load_day
from bomwise.session import scratch_dir
from bomwise.sources import read_stored


def _run(spark: SparkSession, tables_dir: str) -> ShortageRun:
    def t(name: str) -> DataFrame:
        return read_stored(spark, tables_dir, name)

    return plan_shortage(t("as_order"), t("product_master"), t("as_inventory_master"), t("bom_master"), t("inventory_master"),
                         statuses=settings.STATUSES)


def order_promise_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every open order: in stock, buildable now, or waiting for components that older orders take first."""
    run = _run(spark, tables_dir)
    orders = P.ranked_orders(run.allocated, run.bom)
    return P.promise_plan(orders, P.missing_components(P.contested_needs(orders, run.bom, run.snapshot)))


def order_ready_dates(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE) -> DataFrame:
    """Every waiting order with the day on which incoming purchase orders let it be built."""
    run = _run(spark, tables_dir)
    orders = P.ranked_orders(run.allocated, run.bom)
    missing = P.missing_components(P.contested_needs(orders, run.bom, run.snapshot))
    supply = P.expected_supply(read_stored(spark, tables_dir, "purchase_order"), as_of, settings.ALERT_DAYS)
    return P.ready_dates(orders, missing, supply)


def site_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus component stock to move between sites, so that fewer sites are short."""
    run = _run(spark, tables_dir)
    return SP.site_transfers(run.shortage, SP.free_stock(run.snapshot, run.component_demand))


def substitute_cover_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component shortages covered with free stock of substitutes at the same site, urgent components first."""
    run = _run(spark, tables_dir)
    return SP.cover_by_substitutes(run.shortage, SP.free_stock(run.snapshot, run.component_demand),
                                   read_stored(spark, tables_dir, "substitute_master"))


def stock_reach_report(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE) -> DataFrame:
    """How long each site's component stock lasts at last year's demand, and when an order last needed it."""
    def t(name: str) -> DataFrame:
        return read_stored(spark, tables_dir, name)

    return SP.stock_reach(t("as_order"), S.normalize_products(t("product_master")), S.normalize_bom(t("bom_master")),
                          S.latest_snapshot(t("inventory_master")), as_of)


def shortage_change_report(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
                           file_name: str = settings.ORDER_FILE, out_dir: str | None = None) -> DataFrame:
    """Shortages that the day's uploads made, ended or changed, and whether demand or stock moved."""
    before = _run(spark, tables_dir)
    out = out_dir or scratch_dir(spark, "day-load")
    _, tables = run_side_by_side([lambda: before.summary, lambda: load_day(spark, tables_dir, out, as_of, file_name)])
    after = plan_shortage(tables["as_order"], tables["product_master"], read_stored(spark, tables_dir, "as_inventory_master"),
                          tables["bom_master"], tables["inventory_master"], statuses=settings.STATUSES)

    def state(run: ShortageRun) -> DataFrame:
        return run.component_demand.join(run.snapshot, ["pkid", "plant_site"], "full")

    return SP.shortage_changes(state(before), state(after))
