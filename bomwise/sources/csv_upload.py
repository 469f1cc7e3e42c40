"""Reading headed CSV upload files: per-file encoding and file line numbers.

Upload files come from planners' desktops: UTF-8 (often with a byte-order
mark) or the Korean Windows code page. Each file is first scanned as raw
text lines; a file whose every line is valid UTF-8 is read as UTF-8, any
other as CP949 (Java's ``MS949``). The same scan finds files with a line
break inside a quoted cell: a line of theirs has an odd number of quote marks.
Such a file is read by one task; all others may be split. Only these two flags
per file reach the driver.

Line numbers count records, however many lines one spans. A large upload may be
a folder of part files; its lines are numbered through, in the order of the
parts' names. A file may be split across several tasks, and splits of one file
are not read in file order. Each row carries its split's byte offset
(``_metadata.file_block_start``) and an id that grows within the split;
per-split counts (one row per split) turn that into 1-based data line numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from bomwise.session import checkpoint_dir
from bomwise.sources.sinks import BYTE_ORDER_MARK, CSV_FORM

FALLBACK_ENCODING = "MS949"


def file_forms(spark: SparkSession, paths: Sequence[str], fallback: str = FALLBACK_ENCODING) -> dict[str, tuple[str, bool]]:
    """File path -> its encoding (``UTF-8`` when the whole file decodes as such, else ``fallback``) and whether cells span lines."""
    text = spark.read.text(list(paths))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    flags = (text.select(F.col("_metadata.file_path").alias("path"), (~F.is_valid_utf8("value")).alias("bad"), (quotes % 2 == 1).alias("open"))
             .groupBy("path").agg(F.bool_or("bad").alias("bad"), F.bool_or("open").alias("open")).collect())
    return {r.path: (fallback if r.bad else "UTF-8", r.open) for r in flags}


def with_line_numbers(df: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Add ``file_name`` and ``line_no``: the upload's name and the row's 1-based position within the upload.

    ``df`` carries ``file_col`` and ``_split`` (the split's byte offset), taken
    from the scan's ``_metadata`` right after reading. One task reads a split
    from its start to its end, so ids grow by one from row to row of a split.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    splits = tagged.groupBy(file_col, "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("_upload").orderBy(file_col, "_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (splits.withColumn("_upload", F.regexp_replace(file_col, r"/part-[^/]+$", ""))
               .select(file_col, "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift"),
                       upload_name(F.col(file_col)).alias("file_name")))
    return (tagged.join(F.broadcast(offsets), [file_col, "_split"])
            .withColumn("line_no", (F.col("_id") + F.col("_shift")).cast("bigint")).drop("_split", "_id", "_shift"))


def upload_name(path):
    """The upload's name: the file name, or for a Spark part file the name of its folder."""
    base = F.regexp_extract(path, r"([^/]+)$", 1)
    folder = F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)
    return F.when(base.startswith("part-"), folder).otherwise(base)


def _upload(path: str) -> str:
    """What the parts of one upload have in common: their folder; a single file stands for itself."""
    folder, _, name = path.rpartition("/")
    return folder if name.startswith("part-") else path


def read_uploads(spark: SparkSession, paths: Sequence[str], fallback: str = FALLBACK_ENCODING) -> DataFrame:
    """Read headed CSV uploads, every cell as text, with ``file_name`` and ``line_no``.

    Headers are trimmed and upper-cased (a leading byte-order mark is
    dropped); files with different columns are unioned by name.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    out = None
    groups: dict[tuple, list[str]] = {}
    forms = file_forms(spark, paths, fallback)
    # A part may hold no letter that tells the encoding, so all parts of an upload take the one that any of them needs.
    old = {_upload(path) for path, (encoding, _) in forms.items() if encoding == fallback}

    def reader(encoding: str, spans_lines: bool) -> DataFrameReader:
        return spark.read.options(**CSV_FORM).option("encoding", encoding).option("multiLine", spans_lines)

    for path, (encoding, spans_lines) in forms.items():
        form = (fallback if _upload(path) in old else encoding, spans_lines)
        # Spark takes the column names of one file for all it reads together.
        groups.setdefault((*form, *reader(*form).csv(path).columns), []).append(path)
    for (encoding, spans_lines, *_), files in sorted(groups.items()):
        raw = reader(encoding, spans_lines).csv(files)
        cells = [c for c in raw.columns]
        tagged = raw.select(*[F.col(f"`{c}`") for c in cells], F.col("_metadata.file_path").alias("file_path"),
                            F.col("_metadata.file_block_start").alias("_split"))
        named = tagged.toDF(*[c.lstrip(BYTE_ORDER_MARK).strip().upper() for c in cells], "file_path", "_split")
        out = named if out is None else out.unionByName(named, allowMissingColumns=True)
    if out is None:
        raise ValueError("no upload files to read")
    return with_line_numbers(out)
