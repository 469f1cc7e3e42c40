"""From raw documents to packed training sequences.

Each stage takes the table that the one before it kept and returns what it
keeps itself; :func:`run` writes every stage's result to the session's shared
folder and goes on from there, so a stopped stage loses only its own work.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomwise.llm.batches import with_keys
from bomwise.llm.packing import pack_documents
from bomwise.llm.quality import score_quality
from bomwise.llm.secrets import mask_secrets
from bomwise.llm.simhash import near_duplicates
from bomwise.llm.suffixes import remove_repeats
from bomwise.llm.tokens import vocabulary_path
from bomwise.session import scratch_dir


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought in line with the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*(F.col(f"`{name}`") for name in columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    return score_quality(docs, out_col="__quality").where("__quality.kept").drop("__quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id.

    Rows with a repeated id or none count one by one, those without an id first.
    """
    rows = with_keys(docs, "doc_id", "text", docs.columns)
    groups = near_duplicates(rows, "key")
    copies = groups.where(F.col("key") != F.col("component_id")).select("key")
    return rows.join(copies, "key", "left_anti").select("rest.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the text that starts earlier in the corpus. A null text becomes an empty one."""
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("others")
    left = remove_repeats(docs.select("doc_id", "text", others), keep=["others"], whole_characters=True)
    return _with_text(left.select("others.*", F.col("kept").cast("string").alias("text")), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by a mask."""
    return _with_text(mask_secrets(docs, vocabulary_path("byte_bpe_50k.tiktoken")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated text", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; gives the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
