"""Scans of stored tables and upload tables kept as Parquet.

Stored tables are read with their declared schema (``bomwise.schemas.STORED``)
so every job sees the same column types. Column selection and filters applied
later are pruned and pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomwise.schemas import STORED, UPLOADS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema."""
    return spark.read.schema(STORED[name]).parquet(table_path(tables_dir, name))


def read_upload(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan an upload table: ``(file_name, line_no)`` plus text cells.

    Uploads with a fixed layout are read with their declared schema; a wide
    stock sheet keeps whatever site columns it carries.
    """
    reader = spark.read
    if name in UPLOADS:
        reader = reader.schema(UPLOADS[name])
    return reader.parquet(table_path(tables_dir, name))
