"""Ranking users within tags, and the views derived from the ranking.

The central table is ``ranks(tag, user_id, score, rank, user_count,
percentile)``. Within a tag of n users, users are ordered by score
descending, then user id descending; rank is the position 1..n and
``percentile = (n - rank + 1) * 100 / n``. Equal scores still get distinct
ranks, so the best user gets 100 and a tag's only user 100 whatever the score.

A window partitioned by tag would put a whole tag in one task, and one tag may
hold a third of all rows. Instead the rows are range-partitioned on the full
sort key, so a hot tag spreads over many tasks; each task numbers its rows,
and a small table of per-(tag, partition) counts turns the local numbers into
ranks. That table has at most one row per tag and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsage.functions.columns import floor_div, percentile_of_rank
from tagsage.sources.snapshots import work_root

TOP_N = 100
# Largest offsets table (one row per tag and partition) that is broadcast.
MAX_BROADCAST_OFFSETS = 2_000_000

def rank_order():
    """Tag, then score descending, then user id descending."""
    return [F.col("tag"), F.col("score").desc(), F.col("user_id").desc()]


def tag_percentiles(scores: DataFrame, partitions: int | None = None) -> DataFrame:
    """``tag, user_id, score, rank, user_count, percentile`` from ``tag, user_id, score``.

    ``partitions`` sets how many range partitions the sort uses (by default
    ``spark.sql.shuffle.partitions``). The numbered rows are checkpointed to the
    session's checkpoint folder, so the row numbers the offsets refer to are
    fixed even if a task is recomputed after an executor loss.
    """
    spark = scores.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = rank_order()
    numbered = (
        scores.select("tag", "user_id", "score")
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(
            "tag", "user_id", "score",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
        .checkpoint(eager=True)
    )
    runs = numbered.groupBy("tag", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    by_tag = Window.partitionBy("tag")
    earlier = by_tag.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "tag", "_part", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(by_tag).alias("user_count"),
    ).checkpoint(eager=True)
    # The offsets table is small by construction, but its size is checked
    # before it is broadcast; beyond the limit it is joined by shuffle.
    if offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    rank = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return (
        numbered.join(offsets, ["tag", "_part"])
        .select("tag", "user_id", "score", rank.alias("rank"), F.col("user_count").cast("bigint"))
        .withColumn("percentile", percentile_of_rank("user_count", "rank"))
    )


def top_users_per_tag(ranks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Ranks rows with ``rank <= top_n``; ties do not extend the cut and the
    user count stays the full count."""
    return ranks.where(F.col("rank") <= top_n)


def tag_leaderboards(ranks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """``tag, user_count, users``: the top ``top_n`` (percentile, user_id) pairs
    in rank order. Each list is bounded by ``top_n``."""
    top = top_users_per_tag(ranks, top_n)
    grouped = top.groupBy("tag").agg(
        F.max("user_count").alias("user_count"),
        F.sort_array(F.collect_list(F.struct("rank", "percentile", "user_id"))).alias("_ranked"),
    )
    users = F.transform("_ranked", lambda r: F.struct(r["percentile"].alias("percentile"), r["user_id"].alias("user_id")))
    return grouped.select("tag", "user_count", users.alias("users"))


def user_tag_index(ranks: DataFrame) -> DataFrame:
    """``user_id, tags``: every (percentile, tag) of a user from the uncut
    ranking, percentile descending then tag descending. A list holds at most
    one entry per tag."""
    return ranks.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("percentile", "tag")), asc=False).alias("tags")
    )


def user_raw_scores(scores: DataFrame) -> DataFrame:
    """``user_id, tags``: every (score, tag) of a user, score then tag descending."""
    return scores.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("score", "tag")), asc=False).alias("tags")
    )


def tag_totals(scores: DataFrame) -> DataFrame:
    """``tag, total``: summed score per tag (partial aggregation first)."""
    return scores.groupBy("tag").agg(F.sum("score").cast("bigint").alias("total"))


def positive_total_tags(scores: DataFrame) -> DataFrame:
    """``tag, user_id, score, total`` for tags whose total score is above zero.

    The totals are an aggregate joined back on tag rather than a window over
    the tag, which would hold a hot tag in one task; the totals table has one
    row per tag and is broadcast when the adaptive planner measures it small.
    """
    totals = tag_totals(scores).where(F.col("total") > 0)
    return scores.join(totals, "tag").select("tag", "user_id", "score", "total")


def tag_score_shares(positive: DataFrame) -> DataFrame:
    """``tag, user_id, share``: ``floor(score * 10000 / total)`` in exact integers."""
    scaled = positive.withColumn("_x", F.col("score") * 10000)
    return scaled.select("tag", "user_id", floor_div("_x", "total").alias("share"))


def _pair(number, other):
    """A two-element JSON array with mixed types, e.g. ``[100.0, 9]``; variant
    elements keep each JSON type (a plain array would widen the id to 9.0)."""
    return F.array(number.cast("variant"), other.cast("variant"))


def export_tag_leaderboards_json(leaderboards: DataFrame) -> DataFrame:
    """``row_key, value``: each leaderboard as one JSON object with its serving
    address (family ``Score_F``, qualifier ``Score``), ``count`` and ``Users``."""
    doc = F.struct(
        F.col("tag").alias("Col_Key"),
        F.lit("Score_F").alias("Col_Family"),
        F.lit("Score").alias("Col_Name"),
        F.col("user_count").alias("count"),
        F.transform("users", lambda u: _pair(u["percentile"], u["user_id"])).alias("Users"),
    )
    return leaderboards.select(F.col("tag").alias("row_key"), F.to_json(doc).alias("value"))


def export_user_tags_json(user_tags: DataFrame) -> DataFrame:
    """``row_key, value``: each user's tags as one JSON object (family ``Tags_F``,
    qualifier ``Tags``) with ``Tags`` as ``[percentile, tag]`` pairs."""
    doc = F.struct(
        F.col("user_id").alias("Col_Key"),
        F.lit("Tags_F").alias("Col_Family"),
        F.lit("Tags").alias("Col_Name"),
        F.transform("tags", lambda t: _pair(t["percentile"], t["tag"])).alias("Tags"),
    )
    return user_tags.select(F.col("user_id").cast("string").alias("row_key"), F.to_json(doc).alias("value"))
