"""Writing tables, reports and CSV exports.

Stored tables are immutable Parquet folders: a job writes its result to a new
location and never over a path its own plan reads. CSV exports keep Spark's
parallel writers (one file per partition, each with its own header line).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomwise.session import scratch_dir

BYTE_ORDER_MARK = "\ufeff"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet table at ``path`` (which must not exist)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new table in a scratch folder, for rows that several later steps would each work out again."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, scratch_dir(spark, name)))


def append_rows(df: DataFrame, path: str) -> str:
    """Append accepted rows to a Parquet table."""
    df.write.mode("append").parquet(path)
    return path


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the whole table at ``path`` with ``df``, never partly.

    The rows are written to a new version folder under ``path``; only after
    that write has committed is one row appended to the table's version log.
    Readers (:func:`read_current`) follow the log, so they see either the
    previous complete version or the new one, also when a job dies half-way.
    Returns the new version's path.
    """
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    entry = spark.createDataFrame([(version, time.time_ns())], "version string, written_ns bigint")
    entry.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_versions")
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """The path of the latest committed version of a table written by :func:`replace_table`."""
    log = spark.read.schema("version string, written_ns bigint").parquet(f"{path.rstrip('/')}/_versions")
    row = log.orderBy(F.col("written_ns").desc(), F.col("version").desc()).first()
    if row is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return row.version


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table written by :func:`replace_table`."""
    return spark.read.parquet(current_version(spark, path))


def labelled(df: DataFrame, labels: Mapping[str, str], byte_order_mark: bool = False) -> DataFrame:
    """Rename columns to report labels; optionally mark the first header as UTF-8 with a BOM."""
    renamed = df.withColumnsRenamed(dict(labels)) if labels else df
    if byte_order_mark and renamed.columns:
        first = renamed.columns[0]
        renamed = renamed.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    return renamed


# The common form of CSV: quote marks inside a cell are doubled, and outer white space belongs to the cell.
# An empty cell stands for both NULL and ''.
CSV_FORM = {"header": "true", "encoding": "UTF-8", "escape": '"', "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, labels: Mapping[str, str] | None = None,
               byte_order_mark: bool = False) -> str:
    """Export a listing or report as headed UTF-8 CSV files under ``path``."""
    (labelled(df, labels or {}, byte_order_mark).write.mode("errorifexists")
     .options(**CSV_FORM).csv(path))
    return path


def export_chunks(df: DataFrame, path: str, rows: int = 500) -> DataFrame:
    """Write ``df`` as headed CSV files of at most ``rows`` data rows each.

    Returns one row per written file with its data row count, read back from
    the files themselves.
    """
    trimmed = df.toDF(*[c.strip() for c in df.columns])
    trimmed.write.mode("errorifexists").option("maxRecordsPerFile", rows).options(**CSV_FORM).csv(path)
    return file_row_counts(df.sparkSession, path, trimmed.schema)


def file_row_counts(spark: SparkSession, path: str, schema) -> DataFrame:
    """Data rows per CSV file under ``path`` (header lines excluded)."""
    back = spark.read.options(**CSV_FORM).option("multiLine", True).schema(schema).csv(path)
    return (back.select(F.input_file_name().alias("path"))
            .groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def read_csv_export(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back an export written by :func:`export_csv`, dropping a BOM from the first header."""
    reader = spark.read.options(**CSV_FORM).option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    back = reader.csv(path)
    return back.toDF(*[c.lstrip(BYTE_ORDER_MARK) for c in back.columns])
