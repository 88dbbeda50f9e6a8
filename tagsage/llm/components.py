"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect(links: DataFrame) -> DataFrame:
    """Give each id that occurs in ``links`` (columns ``a``, ``b``) the smallest
    id that it is connected with, as (``id``, ``component``).

    Links are rewired until every component is a star around its smallest id:
    in turn, each id hands its larger neighbours and then its smaller ones to
    the smallest neighbour it knows. The number of turns grows with the
    logarithm of the longest chain. Only sums are read back between turns. Links
    of an id to itself and repeated links are harmless.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.filter("a <> b").agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
        larger = both.join(lowest, F.col("a") == F.col("of")).filter("b >= a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a >= b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "of")
        smaller = larger.join(lowest, F.col("a") == F.col("of")).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")
        )
        stars = smaller.select("x.*").distinct().checkpoint()
    return stars.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
