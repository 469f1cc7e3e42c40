"""Shortage-analysis jobs over a folder of stored tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; parameters
default to the standard daily run (:mod:`bomwise.plans.settings`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bomwise.operators import shortage as S
from bomwise.operators.planning import ShortageRun, plan_shortage
from bomwise.plans import settings
from bomwise.plans.concurrency import run_side_by_side
from bomwise.schemas import R1_LABELS, R2_LABELS, R2_SITE_LABELS
from bomwise.session import scratch_dir
from bomwise.sources import read_stored
from bomwise.sources.sinks import export_csv, read_csv_export, write_table

SHORTAGE_COLUMNS = ["pkid", "plant_site", "required_qty", "stock_qty", "shortage_qty", "is_short", "is_urgent"]


def _run(spark: SparkSession, tables_dir: str, statuses: Sequence[str] | None = settings.STATUSES,
         customers: Sequence[str] | None = None, substitutes: bool = False, single: bool = False) -> ShortageRun:
    """Plan a run over the stored tables; ``single`` when only one output reads the order summary."""
    def t(name: str) -> DataFrame:
        return read_stored(spark, tables_dir, name)

    return plan_shortage(t("as_order"), t("product_master"), t("as_inventory_master"), t("bom_master"),
                         t("inventory_master"), t("substitute_master") if substitutes else None,
                         statuses=statuses, customers=customers, share_summary=not single)


def analysis_scope(spark: SparkSession, tables_dir: str, statuses=settings.STATUSES) -> DataFrame:
    """Orders in the chosen statuses (case-insensitive), pn normalised."""
    scope = S.select_scope(read_stored(spark, tables_dir, "as_order"), statuses)
    return scope.select("order_key", "pn", "order_qty", "delivered_qty", "order_date", "order_status",
                        "urgent_flag")


def latest_stock_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component stock on the latest snapshot date of the whole table."""
    return S.latest_snapshot(read_stored(spark, tables_dir, "inventory_master")).select(
        "pkid", "plant_site", "snapshot_date", "pkid_qty")


def as_stock_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished stock per product by location and in total."""
    return S.as_stock_totals(read_stored(spark, tables_dir, "as_inventory_master"))


def open_order_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope orders joined to products, with the quantity still to deliver."""
    run = _run(spark, tables_dir)
    return run.demand.select("order_key", "pn", "order_date", "order_status", "urgent_flag", "order_qty",
                             "delivered_qty", "remaining_qty", "customer", "plant_site", "part_name", "car_type")


def fifo_as_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After-sales stock allocated to open orders, oldest first."""
    run = _run(spark, tables_dir)
    return run.allocated.select("order_key", "pn", "order_status", "urgent_flag", "customer", "plant_site",
                                "remaining_qty", "as_total", "deducted_qty", "net_qty")


def bom_explosion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component requirements of every order still needing production."""
    return _run(spark, tables_dir).exploded()


def urgent_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components needed by at least one urgent order still to build."""
    return _run(spark, tables_dir, single=True).urgent.select("pkid", "is_urgent")


def component_site_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required quantity per component and plant site."""
    return _run(spark, tables_dir, single=True).component_demand.select("pkid", "plant_site", "required_qty")


def component_site_shortage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand against same-site stock of the latest snapshot, with the shortage flag."""
    return _run(spark, tables_dir, single=True).shortage.select(*SHORTAGE_COLUMNS)


def customer_scoped_shortage(spark: SparkSession, tables_dir: str,
                             customers: Sequence[str] = settings.KEY_CUSTOMERS) -> DataFrame:
    """As component_site_shortage for the demand of chosen customers only."""
    return _run(spark, tables_dir, customers=list(customers), single=True).shortage.select(*SHORTAGE_COLUMNS)


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities per product line of the planning report."""
    return _run(spark, tables_dir, single=True).summary


def product_short_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short components of each product line at the product's site."""
    return _run(spark, tables_dir).short_components()


def product_shortage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report R1."""
    return _run(spark, tables_dir).r1()


def site_demand_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component x snapshot-site matrix of required quantity."""
    return _run(spark, tables_dir, single=True).demand_matrix()


def site_stock_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock of each demanded component at every snapshot site, with the total."""
    return _run(spark, tables_dir).stock_matrix()


def component_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, urgency and short sites per component."""
    return _run(spark, tables_dir, single=True).totals()


def substitute_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substitutes of each component with descriptions and stock by site."""
    inventory = read_stored(spark, tables_dir, "inventory_master")
    return S.substitute_availability(read_stored(spark, tables_dir, "substitute_master"),
                                     S.latest_snapshot(inventory))


def component_shortage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report R2."""
    return _run(spark, tables_dir, substitutes=True).r2()


def producible_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report R3."""
    inventory = read_stored(spark, tables_dir, "inventory_master")
    return S.producible_report(S.normalize_products(read_stored(spark, tables_dir, "product_master")),
                               S.normalize_bom(read_stored(spark, tables_dir, "bom_master")),
                               S.latest_snapshot(inventory))


# ---------------------------------------------------------------- the planning run

def r2_labels(sites: Sequence[str]) -> dict[str, str]:
    """Planner labels of R2, the per-site ones included."""
    labels = dict(R2_LABELS)
    for s in sites:
        labels[f"req_{s}"] = R2_SITE_LABELS[0].format(site=s)
        labels[f"stock_{s}"] = R2_SITE_LABELS[1].format(site=s)
    return labels


def write_reports(run: ShortageRun, out_dir: str) -> dict[str, str]:
    """Write the component shortage, then R1, R2 and R3 of one run under ``out_dir``.

    The component shortage is written first and read back for R1 and R2, so
    the reports share one computation of the demand and cut their lineage
    there; the three reports are then written side by side.
    """
    spark = run.allocated.sparkSession
    paths = {"component_site_shortage": write_table(run.shortage, f"{out_dir}/component_site_shortage")}
    run.use_written_shortage(spark.read.parquet(paths["component_site_shortage"]))
    reports = (("r1_product_shortage", run.r1), ("r2_component_shortage", run.r2), ("r3_producible", run.r3))
    frames = [(name, build()) for name, build in reports]
    written = run_side_by_side([lambda n=name, df=df: write_table(df, f"{out_dir}/{n}") for name, df in frames])
    paths.update({name: path for (name, _), path in zip(frames, written)})
    return paths


def run_shortage_analysis(orders: DataFrame, products: DataFrame, as_inventory: DataFrame, bom: DataFrame,
                          inventory: DataFrame, substitutes: DataFrame, out_dir: str,
                          statuses: Sequence[str] | None = settings.STATUSES,
                          customers: Sequence[str] | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Run the planning analysis, write its reports, return the short (pkid, site) rows.

    The orders are allocated once per run (the run checkpoints their
    product-line summary), the component shortage is written once, and the
    reports are built from those.
    """
    run = plan_shortage(orders, products, as_inventory, bom, inventory, substitutes,
                        statuses=statuses, customers=customers)
    paths = write_reports(run, out_dir)
    spark = orders.sparkSession
    short = (spark.read.parquet(paths["component_site_shortage"]).filter("is_short")
             .select("pkid", "plant_site", "required_qty", "stock_qty", "shortage_qty", "is_urgent"))
    return short, paths


def shortage_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The planning run: write R1, R2, R3 and return the short components per site."""
    def t(name: str) -> DataFrame:
        return read_stored(spark, tables_dir, name)

    out_dir = out_dir or scratch_dir(spark, "planning-run")
    short, _ = run_shortage_analysis(t("as_order"), t("product_master"), t("as_inventory_master"),
                                     t("bom_master"), t("inventory_master"), t("substitute_master"), out_dir)
    return short


def shortage_report_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           run_date=settings.RUN_DATE) -> DataFrame:
    """Write R1 and R2 as UTF-8 CSV with a byte-order mark and the planners' Korean labels."""
    run = _run(spark, tables_dir, substitutes=True)
    out_dir = out_dir or scratch_dir(spark, "report-export")
    stamp = run_date.strftime("%Y%m%d")
    written = []
    for report, df, labels in (("R1", run.r1(), R1_LABELS), ("R2", run.r2(), r2_labels(run.sites))):
        path = export_csv(df, f"{out_dir}/{report}_{stamp}.csv", labels, byte_order_mark=True)
        rows = read_csv_export(spark, path).count()
        written.append((report, path, rows))
    return spark.createDataFrame(written, "report string, path string, rows bigint")
