"""Small helpers shared by the Arrow-batch operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bomwise.session import scratch_dir

# Text bytes worked on at a time, so that memory doesn't follow the batch size.
SLICE_BYTES = 12 << 20


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids and whole texts of the documents table."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def by_size(batches: Iterator[pa.RecordBatch], text_col: int | str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` text bytes; one longer text makes a slice alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the session's shared folder and read from there.

    Later steps then don't depend on what executors hold, and the shuffle files
    that the step needed are removed as soon as it ends.
    """
    spark, setting = table.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    folder, before = scratch_dir(spark, name), spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        table.write.parquet(folder)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(table.schema).parquet(folder)


def with_keys(docs: DataFrame, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """Columns ``key`` (long, unique, ascending with the id), ``text`` (never null) and ``rest``, a struct of ``keep``.

    Whole-number ids that are neither null nor repeated are the keys. Otherwise
    rows are numbered in the order of id, then text, nulls first.
    """
    rest = F.struct(*(F.col(f"`{name}`") for name in keep)).alias("rest")
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), rest)
    if isinstance(docs.schema[id_col].dataType, IntegralType):
        repeats = docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1))
        if repeats.isEmpty():
            return texts.withColumn("key", F.col("key").cast("long"))
    ordered = texts.repartitionByRange("key", "text").sortWithinPartitions("key", "text")
    return stored(ordered.withColumn("key", F.monotonically_increasing_id()), "numbered")
