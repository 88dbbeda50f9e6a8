"""Expert search and checks on the serving cells alone, without the ranks table.

Leaderboard cells (``Score_F``/``Score``) list users as ``[percentile, user]``,
user-tag cells (``Tags_F``/``Tags``) list tags as ``[percentile, tag]``, and
profile cells (``Profile_F``/``Profile``) hold one profile. The three kinds are
loaded separately, so any of them may be missing or out of date. A cell
without its list counts as one with an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsage.operators import search


def _cells(table: DataFrame, family: str, qualifier: str) -> DataFrame:
    return table.where((F.col("family") == family) & (F.col("qualifier") == qualifier))


def _pairs(field: str) -> Column:
    """The list of pairs in a cell, as text."""
    return F.coalesce(F.from_json("value", f"{field} array<array<string>>")[field], F.array())


def leaderboard_entries(table: DataFrame) -> DataFrame:
    """``tag, position, row_key, percentile``: every entry of every leaderboard;
    ``row_key`` is the user id as text."""
    listed = _cells(table, "Score_F", "Score").select(F.col("row_key").alias("tag"), F.posexplode(_pairs("Users")).alias("_at", "_pair"))
    return listed.select(
        "tag", (F.col("_at") + 1).cast("int").alias("position"), F.get("_pair", F.lit(1)).alias("row_key"),
        F.get("_pair", F.lit(0)).cast("double").alias("percentile"),
    )


def user_tags(table: DataFrame) -> DataFrame:
    """``row_key, tags``: each user's ``[percentile, tag]`` pairs as stored."""
    return _cells(table, "Tags_F", "Tags").select("row_key", _pairs("Tags").alias("tags"))


def _last_pair(pairs: str, tag: Column) -> Column:
    """The last pair of a list that names the tag, or null."""
    return F.try_element_at(F.filter(pairs, lambda p: F.get(p, F.lit(1)) == tag), F.lit(-1))


def search_cells(requests: DataFrame, table: DataFrame, k: int = search.K) -> DataFrame:
    """Answer ``requests(query_id, tags)``: ``query_id, position, row_key, match_score, profile``.

    Everyone on a requested tag's leaderboard is a candidate, and is scored by the
    own tag list: the percentile of each requested tag, in request order. The
    best ``k`` are kept before profiles are looked up, so a winner without a profile
    leaves a gap. Lists are read where they lie: a candidate is joined with one
    tag cell, not with a row per tag.
    """
    wanted = search.request_positions(requests).where(F.col("tag").isNotNull()).select("query_id", "tag").distinct()
    candidates = wanted.join(leaderboard_entries(table), "tag").select("query_id", "row_key").distinct()
    percentile = lambda tag: F.coalesce(F.get(_last_pair("_listed", tag), F.lit(0)).cast("double"), F.lit(0.0))
    scored = candidates.join(user_tags(table).withColumnRenamed("tags", "_listed"), "row_key").join(
        requests.select("query_id", "tags"), "query_id"
    ).select(
        "query_id", F.col("row_key").alias("user_id"), F.aggregate("tags", F.lit(0.0), lambda total, tag: total + percentile(tag)).alias("total")
    )
    best = search.top_candidates(search.round_match_scores(scored), k).withColumnRenamed("user_id", "row_key")
    profiles = _cells(table, "Profile_F", "Profile").select("row_key", F.col("value").alias("profile"))
    return best.join(profiles, "row_key").select("query_id", "position", "row_key", "match_score", "profile")


def cell_responses(results: DataFrame, requests: DataFrame) -> DataFrame:
    """``query_id, json``: ``{"users": [...]}`` per request, best first. Each user is the stored
    profile with a closing ``match_score``; a request without a result has an empty list."""
    user = F.concat(F.regexp_replace("profile", r"\s*\}\s*$", ""), F.lit(',"match_score":'), F.to_json(F.array("match_score")).substr(F.lit(2), F.length(F.to_json(F.array("match_score"))) - 2), F.lit("}"))
    grouped = results.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("position", user.alias("_u")))).alias("_r"))
    users = F.coalesce(F.array_join(F.transform("_r", lambda r: r["_u"]), ","), F.lit(""))
    return requests.select("query_id").join(grouped, "query_id", "left").select(
        "query_id", F.concat(F.lit('{"users":['), users, F.lit("]}")).alias("json")
    )


def audit_cells(table: DataFrame) -> DataFrame:
    """``tag, position, user_id, percentile, fault``: leaderboard entries that the user's own cells don't back.

    ``no_profile``: the user has no profile cell. ``no_tags``: there is no tag cell;
    ``tag_missing``: it lacks the tag; ``other_percentile``: its last pair for the tag
    says otherwise. An entry has at most one of the last three.
    """
    profiles = _cells(table, "Profile_F", "Profile").select("row_key", F.lit(True).alias("_profile"))
    listed = user_tags(table).withColumnRenamed("tags", "_listed")
    entries = leaderboard_entries(table).join(profiles, "row_key", "left").join(listed, "row_key", "left")
    own = _last_pair("_listed", F.col("tag"))
    in_tags = (
        F.when(F.col("_listed").isNull(), "no_tags").when(own.isNull(), "tag_missing")
        .when(~F.get(own, F.lit(0)).cast("double").eqNullSafe(F.col("percentile")), "other_percentile")
    )
    faults = F.array_compact(F.array(F.when(F.col("_profile").isNull(), "no_profile"), in_tags))
    return entries.select("tag", "position", F.col("row_key").cast("bigint").alias("user_id"), "percentile", F.explode(faults).alias("fault"))
