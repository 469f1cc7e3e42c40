"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomwise.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` has two whole-number columns; direction and repeats don't matter,
    and links with a null end or to oneself are ignored. Nodes that are their
    own root are left out. Each round moves every neighbour to the smallest
    neighbour of a node, first the larger ones, then all, until nothing moves;
    chains shrink to stars in a number of rounds that follows the logarithm of
    their length. Rounds are checkpointed to the session's shared folder.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns[:2])
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where((a != b) & a.isNotNull() & b.isNotNull())
    stars = stars.distinct().checkpoint()
    seen = None
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        moved = larger.join(least, "node").select(F.explode(F.array(
            F.struct(F.col("node"), F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link"))
        stars = moved.select("link.*").where("node != root").distinct().checkpoint()
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return stars
        seen = state
