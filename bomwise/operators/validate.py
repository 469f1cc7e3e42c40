"""Validation of upload lines and stored rows.

Checks add a ``reason`` column: the first failing rule, NULL for an accepted
line. Rules are column expressions combined with ``when`` chains, reference
checks are joins to distinct keys, and repeated-key checks are aggregates
(``min``/``max`` line per key) joined back, so a key repeated many times is
combined map-side instead of gathered into one window partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomwise.functions import is_blank, norm_key, remove_ws


class MissingColumnsError(ValueError):
    """An upload lacks required columns."""


def conform_columns(df: DataFrame, required: Sequence[str], optional: Sequence[str] = (),
                    keep: Sequence[str] = ()) -> DataFrame:
    """Trim and upper-case headers, fail naming missing required ones, add absent optional ones as NULL.

    ``keep`` names columns (such as ``file_name``) kept as they are.
    """
    kept = set(keep)
    renamed = df.toDF(*[c if c in kept else c.strip().upper() for c in df.columns])
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise MissingColumnsError("missing required column(s): " + ", ".join(missing))
    for c in optional:
        if c not in renamed.columns:
            renamed = renamed.withColumn(c, F.lit(None).cast("string"))
    return renamed


def header_key(label: str) -> str:
    """The matching form of a header: all white space removed, upper-cased."""
    return "".join(label.split()).upper()


def match_headers(headers: DataFrame, canonical: Iterable[str], header_col: str = "header") -> DataFrame:
    """Match header texts to canonical labels ignoring case and all white space.

    Adds ``canonical`` (NULL when nothing matches). The canonical list is a
    short fixed list, so it is joined as a broadcast table.
    """
    spark = headers.sparkSession
    labels = spark.createDataFrame([(header_key(c), c) for c in canonical], "_k string, canonical string")
    return (headers.withColumn("_k", F.upper(remove_ws(header_col)))
            .join(F.broadcast(labels), "_k", "left").drop("_k"))


def normalize_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim every kind of outer white space and upper-case the given key columns."""
    return df.withColumns({c: norm_key(c) for c in cols})


def missing_columns(cols: Sequence[str]) -> Column:
    """Names of the columns that are NULL or blank, joined by ', ' (NULL when none)."""
    names = F.array_compact(F.array(*[F.when(is_blank(c), F.lit(c)) for c in cols]))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def any_blank(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | is_blank(c)
    return out


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose condition is true, else NULL."""
    out = None
    for reason, failed in rules:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")


def known_keys(df: DataFrame, key: Column | str, dim: DataFrame, dim_key: Column | str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's key occurs among ``dim``'s keys (NULL key is unknown)."""
    k = F.col(key) if isinstance(key, str) else key
    d = F.col(dim_key) if isinstance(dim_key, str) else dim_key
    keys = dim.select(d.alias("_dim_key")).dropna().distinct().withColumn(flag, F.lit(True))
    return (df.withColumn("_probe", k).join(keys, F.col("_probe") == F.col("_dim_key"), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_probe", "_dim_key"))


def repeated_keys(df: DataFrame, partition: Sequence[str], keys: Sequence[str], eligible: Column,
                  keep: str = "last", order: str = "line_no", flag: str = "_repeated") -> DataFrame:
    """Flag eligible rows that lose to another eligible row with the same key.

    ``keep='last'``: every eligible row but the one with the greatest ``order``
    is flagged; ``keep='first'``: every one but the smallest. The winner per key
    comes from a grouped ``max``/``min`` (partial aggregation before the
    shuffle), joined back on the key.
    """
    pick = F.max if keep == "last" else F.min
    group = [*partition, *keys]
    winners = (df.filter(eligible).groupBy(*group).agg(pick(order).alias("_winner")))
    joined = df.join(winners, group, "left")
    return (joined.withColumn(flag, eligible & F.col("_winner").isNotNull() & (F.col(order) != F.col("_winner")))
            .drop("_winner"))


def error_report(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union of rejected lines of several uploads, each tagged with its table name."""
    out = None
    for name, rejected in parts.items():
        tagged = rejected.select(F.lit(name).alias("table_name"), "file_name", "line_no", "reason")
        out = tagged if out is None else out.unionByName(tagged)
    return out
