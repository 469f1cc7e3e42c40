"""Upload jobs: product, BOM and stock-sheet loads, upload checks, and the daily run.

Loads write the new table version to a new location (stored tables are
immutable Parquet), rejected lines to a quarantine table, and return the
accepted rows or the new table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomwise.operators import audit as A
from bomwise.operators import loads as L
from bomwise.operators import orders as O
from bomwise.operators import stock as ST
from bomwise.operators.changes import update_products
from bomwise.operators.purchases import assign_ids
from bomwise.operators.search import preview
from bomwise.operators.validate import error_report
from bomwise.plans import settings
from bomwise.plans.concurrency import run_side_by_side
from bomwise.plans.order_jobs import apply_extract, written_orders
from bomwise.plans.shortage_jobs import run_shortage_analysis
from bomwise.schemas import STORED
from bomwise.session import scratch_dir
from bomwise.sources import read_stored, read_upload
from bomwise.sources import history as H
from bomwise.sources.sinks import export_csv, write_table, written

def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_stored(spark, tables_dir, name)


def product_upload_load(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
                        out_dir: str | None = None) -> DataFrame:
    """Check the product file; write rejects, the enlarged product table and both counts; return new products."""
    products = _t(spark, tables_dir, "product_master")
    sites = _t(spark, tables_dir, "plant_site")
    registered = len(sites.select("site_code").limit(1).collect()) > 0
    accepted, rejected = L.load_products(read_upload(spark, tables_dir, "product_upload"), products, sites, as_of,
                                         sites_registered=registered)
    out = out_dir or scratch_dir(spark, "product-load")
    new_rows = write_table(accepted, f"{out}/accepted")
    bad_lines = write_table(rejected, f"{out}/rejected")
    new = spark.read.parquet(new_rows)
    write_table(products.unionByName(new), f"{out}/product_master")
    counts = new.agg(F.count("pn").alias("accepted")).join(spark.read.parquet(bad_lines).agg(F.count("reason").alias("rejected")))
    write_table(counts, f"{out}/counts")
    return new


def bom_upload_load(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
                    out_dir: str | None = None) -> DataFrame:
    """Check the BOM file; quarantine rejects; write the enlarged BOM table; return the new lines."""
    bom = _t(spark, tables_dir, "bom_master")
    accepted, rejected = L.load_bom(read_upload(spark, tables_dir, "bom_upload"), bom,
                                    _t(spark, tables_dir, "product_master"), as_of)
    out = out_dir or scratch_dir(spark, "bom-load")
    new_rows = write_table(accepted, f"{out}/accepted")
    write_table(rejected, f"{out}/rejected")
    write_table(bom.unionByName(spark.read.parquet(new_rows).withColumn("bom_qty", F.col("bom_qty").cast("double"))),
                f"{out}/bom_master")
    return spark.read.parquet(new_rows)


# ---------------------------------------------------------------- stock sheets

def stock_sheet_unpivot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wide stock sheets as long dated rows per component and registered site; rejects quarantined."""
    codes = ST.registered_codes(_t(spark, tables_dir, "plant_site"))
    rows, rejected = ST.unpivot_sheets(read_upload(spark, tables_dir, "stock_sheet"), codes)
    write_table(rejected, f"{out_dir or scratch_dir(spark, 'stock-sheet')}/rejected")
    return rows


def upsert_history(spark: SparkSession, history: str, rows: DataFrame, inventory: DataFrame) -> str:
    """Upsert rows into the stock history, writing only the snapshot dates they touch.

    The touched dates' current content is read, upserted and written as a
    new version of those dates (see :mod:`bomwise.sources.history`), so the
    write never reads or replaces the files it produces. Dates not written
    before are read from the stored table ``inventory``. ``rows`` are read
    for their dates, their keys and their content, so give them as a table.
    """
    dates = [r[0] for r in rows.select("snapshot_date").distinct().collect()]
    if dates:
        current = read_history(spark, history, inventory).filter(F.col("snapshot_date").isin(dates))
        H.write_dates(ST.upsert_inventory(current, rows), history, dates)
    return history


def read_history(spark: SparkSession, path: str, inventory: DataFrame) -> DataFrame:
    """The current stock rows of all dates: those of ``inventory`` with the history's dates in place of its own."""
    return H.read(spark, path, inventory)


def stock_sheet_upsert(spark: SparkSession, tables_dir: str, history: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Upsert every stock sheet into the stock history; returns the whole new table."""
    rows, inventory = stock_sheet_unpivot(spark, tables_dir, out_dir), _t(spark, tables_dir, "inventory_master")
    path = upsert_history(spark, history or scratch_dir(spark, "stock-history"), written(rows, "stock-rows"), inventory)
    return read_history(spark, path, inventory)


def stock_history_after_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stock sheets, then show the four latest snapshots side by side."""
    return ST.inventory_history(stock_sheet_upsert(spark, tables_dir), settings.HISTORY_DEPTH)


def stock_cell_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site cell of the stock sheets read as a whole quantity."""
    sheet = read_upload(spark, tables_dir, "stock_sheet")
    cols = [c for c in sheet.columns if c not in ("file_name", "line_no", "snapshot_date", "pkid")]
    return ST.stock_cells(sheet, cols)


# ---------------------------------------------------------------- upload checks

def _order_file(spark: SparkSession, tables_dir: str, file_name: str) -> DataFrame:
    return read_upload(spark, tables_dir, "order_upload").filter(F.col("file_name") == file_name)


def upload_error_report(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
                        file_name: str = settings.ORDER_FILE, out_dir: str | None = None) -> DataFrame:
    """All rejected upload lines of the day; exported as CSV with counts per table and reason."""
    products = _t(spark, tables_dir, "product_master")
    orders_bad = O.rejected_lines(O.check_order_lines(_order_file(spark, tables_dir, file_name), products))
    _, products_bad = L.load_products(read_upload(spark, tables_dir, "product_upload"), products,
                                      _t(spark, tables_dir, "plant_site"), as_of)
    _, bom_bad = L.load_bom(read_upload(spark, tables_dir, "bom_upload"), _t(spark, tables_dir, "bom_master"),
                            products, as_of)
    report = error_report({"order_upload": orders_bad, "product_upload": products_bad, "bom_upload": bom_bad})
    out = out_dir or scratch_dir(spark, "upload-errors")
    path = write_table(report, f"{out}/rejected")
    export_csv(spark.read.parquet(path), f"{out}/rejected.csv")
    write_table(spark.read.parquet(path).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("lines")),
                f"{out}/counts")
    return spark.read.parquet(path)


def upload_preview(spark: SparkSession, tables_dir: str, n: int = settings.PREVIEW_LINES) -> DataFrame:
    """First lines of each upload file with the file's total line count."""
    out = None
    for name in ("order_upload", "product_upload", "bom_upload", "stock_sheet"):
        part = preview(read_upload(spark, tables_dir, name), n).select(
            F.lit(name).alias("table_name"), "file_name", "line_no", "total_lines")
        out = part if out is None else out.unionByName(part)
    return out


def required_value_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BOM file lines with a missing required value and which columns are missing."""
    return L.required_value_report(read_upload(spark, tables_dir, "bom_upload"), ["parent_pn", "child_pkid", "bom_qty"])


def repeated_header_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines repeated inside the data of each upload table."""
    def u(name: str) -> DataFrame:
        return read_upload(spark, tables_dir, name)

    return A.header_lines({"order_upload": (u("order_upload"), "order_key"),
                           "product_upload": (u("product_upload"), "pn"),
                           "bom_upload": (u("bom_upload"), "parent_pn"),
                           "stock_sheet": (u("stock_sheet"), "pkid")})


def bom_qty_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BOM upload quantities parsed to six places, flagged when not positive numbers."""
    return A.bom_qty_check(read_upload(spark, tables_dir, "bom_upload"))


def stored_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product file lines whose product number is already stored."""
    return A.stored_key_lines(read_upload(spark, tables_dir, "product_upload"),
                              _t(spark, tables_dir, "product_master"), "pn")


def product_master_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored products with attributes overwritten from product-file lines of known keys."""
    new, refused = update_products(_t(spark, tables_dir, "product_master"),
                                   read_upload(spark, tables_dir, "product_upload"),
                                   _t(spark, tables_dir, "plant_site"))
    out = out_dir or scratch_dir(spark, "product-update")
    write_table(refused.filter(F.col("reason") == "unknown site"), f"{out}/refused")
    return new


# ---------------------------------------------------------------- the day's cycle

def load_day(spark: SparkSession, tables_dir: str, out: str, as_of: dt.date, file_name: str,
             history: str | None = None) -> dict[str, DataFrame]:
    """Load the day's uploads into new versions of the order, product, BOM and stock tables, and return those.

    Reconcile the order extract; add accepted products, then accepted BOM
    lines (checked against the enlarged product table); upsert the stock
    sheets. The three chains touch different tables, so they run side by side.
    Every updated table and quarantine is written under ``out``, the stock
    history too unless ``history`` names another place.
    """
    products = _t(spark, tables_dir, "product_master")
    sites = _t(spark, tables_dir, "plant_site")
    inventory = _t(spark, tables_dir, "inventory_master")
    codes = ST.registered_codes(sites)

    def orders_chain():
        return apply_extract(_t(spark, tables_dir, "as_order"), _order_file(spark, tables_dir, file_name), products,
                             as_of, f"{out}/as_order")[0]

    def masters_chain():
        new_products, product_bad = L.load_products(read_upload(spark, tables_dir, "product_upload"), products,
                                                    sites, as_of)
        products_path = write_table(products.unionByName(new_products.select(*products.columns)),
                                    f"{out}/product_master")
        write_table(product_bad, f"{out}/rejected_product_lines")
        bom = _t(spark, tables_dir, "bom_master")
        new_bom, bom_bad = L.load_bom(read_upload(spark, tables_dir, "bom_upload"), bom,
                                      spark.read.parquet(products_path), as_of)
        bom_path = write_table(bom.unionByName(new_bom.select("parent_pn", "child_pkid",
                                                              F.col("bom_qty").cast("double").alias("bom_qty"),
                                                              "created_at")), f"{out}/bom_master")
        write_table(bom_bad, f"{out}/rejected_bom_lines")
        return products_path, bom_path

    def stock_chain():
        stock_rows, stock_bad = ST.unpivot_sheets(read_upload(spark, tables_dir, "stock_sheet"), codes)
        write_table(stock_bad, f"{out}/rejected_stock_cells")
        return upsert_history(spark, history or f"{out}/inventory_master", written(stock_rows, "stock-rows"), inventory)

    orders_path, (products_path, bom_path), stock_path = run_side_by_side([orders_chain, masters_chain, stock_chain])
    return {"as_order": written_orders(spark, orders_path), "product_master": spark.read.parquet(products_path),
            "bom_master": spark.read.schema(STORED["bom_master"]).parquet(bom_path),
            "inventory_master": read_history(spark, stock_path, inventory)}


def daily_planning_run(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
                       file_name: str = settings.ORDER_FILE, out_dir: str | None = None,
                       history: str | None = None) -> DataFrame:
    """Load the day's uploads into new table versions, then rerun the shortage analysis on them.

    Every updated table, quarantine and report is written under ``out_dir``.
    Give the same ``history`` every day to keep one stock history; by default it
    lies under ``out_dir`` too. Returns the short (pkid, site) rows.
    """
    out = out_dir or scratch_dir(spark, "daily-run")
    tables = load_day(spark, tables_dir, out, as_of, file_name, history)
    short, _ = run_shortage_analysis(tables["as_order"], tables["product_master"], _t(spark, tables_dir, "as_inventory_master"),
                                     tables["bom_master"], tables["inventory_master"],
                                     _t(spark, tables_dir, "substitute_master"), f"{out}/reports")
    return short


def substitute_upload_load(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
                           out_dir: str | None = None) -> DataFrame:
    """Check the substitute files and write the table enlarged by the new rows; return every line with its reason, NULL if accepted."""
    stored = _t(spark, tables_dir, "substitute_master")
    accepted, rejected = L.load_substitutes(spark.read.parquet(f"{tables_dir}/substitute_upload.parquet"), stored, as_of)
    out = out_dir or scratch_dir(spark, "substitute-load")
    new_rows = write_table(assign_ids(accepted, stored, "sub_id", ["file_name", "line_no"], "sub_id"), f"{out}/accepted")
    write_table(rejected, f"{out}/rejected")
    write_table(stored.unionByName(spark.read.parquet(new_rows).select(*stored.columns)), f"{out}/substitute_master")
    new = spark.read.parquet(new_rows).select("file_name", "line_no", F.lit(None).cast("string").alias("reason"))
    return new.unionByName(spark.read.parquet(f"{out}/rejected"))


def site_upload_load(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.RUN_DATE,
                     out_dir: str | None = None) -> DataFrame:
    """Check the site file, write the enlarged site table; return every line with its reason, NULL if it registers a site."""
    lines = spark.read.parquet(f"{tables_dir}/site_upload.parquet")
    sites = _t(spark, tables_dir, "plant_site")
    accepted, rejected = L.load_sites(lines, sites, as_of)
    write_table(sites.unionByName(accepted), f"{out_dir or scratch_dir(spark, 'site-load')}/plant_site")
    return (lines.join(rejected, ["file_name", "line_no"], "left").select("file_name", "line_no", "site_code", "reason"))
