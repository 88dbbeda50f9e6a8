"""The posts that earned people their place in a search result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsage.functions import split_tags

POSTS = 3


def result_evidence(results: DataFrame, requests: DataFrame, scored: DataFrame, m: int = POSTS) -> DataFrame:
    """``query_id, position, user_id, place, post_id, post_type, score, matched_tags``:
    the ``m`` best posts behind each row of ``results``.

    A post counts if its owner is the person found and it carries a requested tag
    (``scored`` has the ``post_reputation`` rows). The best posts of a result are
    among the best ``m`` of each of its tags, so only those are joined with the
    results, however many posts a person has or requests find that person.
    """
    tags = F.array_distinct(F.array_compact("tags")).alias("tags")
    found = results.select("query_id", "position", "user_id").join(requests.select("query_id", tags), "query_id")
    by_tag = found.select("*", F.explode("tags").alias("tag"))

    posts = scored.select(
        "post_id", "post_type", F.col("owner_id").alias("user_id"), "score", F.array_distinct(split_tags("tags")).alias("post_tags")
    )
    tagged = posts.select("*", F.explode("post_tags").alias("tag")).join(by_tag.select("user_id", "tag").distinct(), ["user_id", "tag"], "left_semi")
    best_first = [F.col("score").desc(), F.col("post_id").desc()]
    of_tag = Window.partitionBy("user_id", "tag").orderBy(*best_first)
    best = tagged.dropDuplicates(["post_id", "tag"]).withColumn("_n", F.row_number().over(of_tag)).where(F.col("_n") <= m)

    joined = by_tag.join(best, ["user_id", "tag"]).dropDuplicates(["query_id", "position", "post_id"])
    of_result = Window.partitionBy("query_id", "position").orderBy(*best_first)
    placed = joined.withColumn("place", F.row_number().over(of_result)).where(F.col("place") <= m)
    matched = F.filter("tags", lambda tag: F.array_contains("post_tags", tag))
    return placed.select("query_id", "position", "user_id", "place", "post_id", "post_type", "score", matched.alias("matched_tags"))


def with_titles(evidence: DataFrame, posts: DataFrame, titles: DataFrame) -> DataFrame:
    """Add the question's ``title`` from ``titles(post_id, title)``; an answer takes that of its question."""
    question = F.when(F.col("post_type") == "1", F.col("post_id")).otherwise(F.col("parent_id"))
    questions = posts.select("post_id", question.alias("_question")).join(evidence.select("post_id"), "post_id", "left_semi").dropDuplicates(["post_id"])
    named = titles.select(F.col("post_id").alias("_question"), "title").dropDuplicates(["_question"])
    return evidence.join(questions, "post_id", "left").join(named, "_question", "left").select(*evidence.columns, "title")
