"""Listing, search, purchase and data-quality jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomwise.functions import norm_key
from bomwise.operators import audit as A
from bomwise.operators import loads as L
from bomwise.operators import purchases as P
from bomwise.operators import search as Q
from bomwise.operators import stock as ST
from bomwise.plans import settings
from bomwise.plans.shortage_jobs import component_shortage_report
from bomwise.session import scratch_dir
from bomwise.sources import read_stored
from bomwise.sources.sinks import export_chunks, export_csv, write_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_stored(spark, tables_dir, name)


def product_search(spark: SparkSession, tables_dir: str, term: str | None = settings.PRODUCT_TERM) -> DataFrame:
    """Products whose number, name, customer or site contains the pattern."""
    return Q.search_products(_t(spark, tables_dir, "product_master"), term)


def bom_search(spark: SparkSession, tables_dir: str, term: str | None = settings.BOM_TERM) -> DataFrame:
    """BOM lines of products whose number contains the pattern."""
    return Q.search_bom(_t(spark, tables_dir, "bom_master"), term)


def substitute_search(spark: SparkSession, tables_dir: str,
                      term: str | None = settings.SUBSTITUTE_TERM) -> DataFrame:
    """Substitute rows whose component or substitute number contains the pattern."""
    return Q.search_substitutes(_t(spark, tables_dir, "substitute_master"), term)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct customers and plant sites offered as filters."""
    return Q.filter_options(_t(spark, tables_dir, "product_master"), _t(spark, tables_dir, "inventory_master"))


def products_without_bom(spark: SparkSession, tables_dir: str, customers=None, sites=None,
                         run_date: dt.date = settings.RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Products that are no BOM's parent; the list is exported as UTF-8 CSV named with the date."""
    found = Q.products_without_bom(_t(spark, tables_dir, "product_master"), _t(spark, tables_dir, "bom_master"),
                                   customers, sites)
    out = out_dir or scratch_dir(spark, "products-without-bom")
    path = write_table(found, f"{out}/listing")
    export_csv(spark.read.parquet(path), f"{out}/products_without_bom_{run_date.strftime('%Y%m%d')}.csv")
    return spark.read.parquet(path)


def inventory_history(spark: SparkSession, tables_dir: str, n: int = settings.HISTORY_DEPTH) -> DataFrame:
    """Stock per component and site on the latest snapshot dates, newest first."""
    return ST.inventory_history(_t(spark, tables_dir, "inventory_master"), n)


def as_stock_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After-sales stock as a product x location matrix with the last update date."""
    return ST.as_stock_matrix(_t(spark, tables_dir, "as_inventory_master"))


def purchase_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase orders in board order."""
    return P.purchase_board(_t(spark, tables_dir, "purchase_order"))


def eta_alerts(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
               days: int = settings.ALERT_DAYS) -> DataFrame:
    """Purchase orders classified done, delayed, imminent or normal."""
    return P.eta_alerts(_t(spark, tables_dir, "purchase_order"), as_of, days)


def po_number_assign(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE) -> DataFrame:
    """Next numbers of the day for purchase orders without one, in po_id order."""
    po = _t(spark, tables_dir, "purchase_order")
    new = po.filter(F.col("po_number").isNull()).select("po_id")
    return P.assign_po_numbers(new, po, as_of, [F.col("po_id")]).select("po_id", "po_number")


def short_component_purchases(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
                              days: int = settings.ALERT_DAYS) -> DataFrame:
    """Open purchase orders of every short component of R2, with their arrival alerts."""
    short = component_shortage_report(spark, tables_dir).select("pkid", "total_shortage")
    po = _t(spark, tables_dir, "purchase_order")
    alerts = (po.select("po_id", norm_key("pkid").alias("pkid"), "order_qty", "eta", "status")
              .withColumn("alert", P.eta_alert(as_of, days)).filter(F.col("alert") != "done"))
    return alerts.join(short, "pkid").select("pkid", "po_id", "order_qty", "eta", "alert", "total_shortage")


def purchase_coverage(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE) -> DataFrame:
    """Per short component of R2: open purchase quantity, the part of the shortage it covers, first ETA."""
    short = component_shortage_report(spark, tables_dir).select("pkid", "total_shortage")
    return P.purchase_coverage(short, _t(spark, tables_dir, "purchase_order"), as_of)


def orphan_reference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to products that do not exist, per table, with row counts."""
    return A.orphan_references(_t(spark, tables_dir, "product_master"), {
        "as_order": _t(spark, tables_dir, "as_order").select("pn"),
        "bom_master": _t(spark, tables_dir, "bom_master").select("parent_pn"),
        "as_inventory_master": _t(spark, tables_dir, "as_inventory_master").select("pn"),
    })


def stored_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of declared keys, ranges, allowed values and lengths per table and rule."""
    names = ["as_order", "product_master", "bom_master", "inventory_master", "as_inventory_master",
             "purchase_order", "plant_site", "substitute_master"]
    return A.constraint_audit({n: _t(spark, tables_dir, n) for n in names})


def stored_header_purge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Header lines stored as products or sites; both tables are rewritten without them."""
    products, sites = _t(spark, tables_dir, "product_master"), _t(spark, tables_dir, "plant_site")
    found = A.header_rows(products, sites)
    clean_products, clean_sites = A.purge_header_rows(products, sites)
    out = out_dir or scratch_dir(spark, "header-purge")
    write_table(clean_products, f"{out}/product_master")
    write_table(clean_sites, f"{out}/plant_site")
    return found


def unregistered_site_product_purge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products of unregistered sites, deleted unless they have orders; the product table is rewritten."""
    products = _t(spark, tables_dir, "product_master")
    outcomes = A.unregistered_site_products(products, _t(spark, tables_dir, "plant_site"),
                                            _t(spark, tables_dir, "as_order"))
    out = out_dir or scratch_dir(spark, "site-purge")
    path = write_table(outcomes, f"{out}/outcomes")
    write_table(A.delete_products(products, spark.read.parquet(path)), f"{out}/product_master")
    return spark.read.parquet(path)


def substitute_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substitute rows repeating an earlier row exactly (NULL equals '')."""
    return L.exact_duplicates(_t(spark, tables_dir, "substitute_master"))


def report_chunk_export(spark: SparkSession, tables_dir: str, rows: int = settings.CHUNK_ROWS,
                        out_dir: str | None = None) -> DataFrame:
    """All stored orders as headed CSV files of at most ``rows`` data rows; one row per file."""
    out = out_dir or scratch_dir(spark, "order-chunks")
    return export_chunks(_t(spark, tables_dir, "as_order"), f"{out}/as_order", rows)


def purchase_cell_patch(spark: SparkSession, tables_dir: str, now: dt.datetime = dt.datetime(2024, 12, 17, 9, 0, 0)) -> DataFrame:
    """The purchase orders with the planners' edits of single cells."""
    edits = spark.read.parquet(f"{tables_dir}/purchase_edit.parquet").withColumnRenamed("column_name", "column")
    return P.patch_purchase_orders(read_stored(spark, tables_dir, "purchase_order"), edits, now)
