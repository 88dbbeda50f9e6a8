"""Batch searches keep the work of a request in the task it was dealt to."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagsage.operators import search
from tagsage.plans import jobs
from tagsage.sources.spec import SpecField
from tagsage.streaming.incremental import RANK_SCHEMA
from conftest import write_inputs


def _table(spark, folder, requests):
    """Stored tables, the one of the requests being by far the smaller file."""
    ranks = [(tag, user, 1000 - user, user, 900, (901 - user) / 9) for tag in "abc" for user in range(1, 901)]
    spark.createDataFrame(ranks, RANK_SCHEMA).write.parquet(f"{folder}/ranks")
    tags = F.array(F.lit("a"), F.lit("b"), F.lit(None), F.lit("a"))
    spark.range(requests).select(F.col("id").alias("query_id"), tags.alias("tags")).coalesce(1).write.parquet(f"{folder}/requests")
    return spark.read.parquet(f"{folder}/requests"), spark.read.parquet(f"{folder}/ranks")


def test_candidates_are_found_where_their_request_is(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "REQUESTS_PER_TASK", 10)
    requests, ranks = _table(spark, scratch, 95)
    positions = search.request_positions(requests)
    candidates = search.distinct_candidates(search.match_tag_leaders(positions, ranks, 50))
    per_task = candidates.groupBy(F.spark_partition_id()).agg(F.count_distinct("query_id").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in per_task) == 95 * 50
    assert len(per_task) > 8  # more than spark.sql.shuffle.partitions of these tests
    assert max(r["n"] for r in per_task) < 30


def test_leaders_of_many_tags_give_the_same_answers(spark, scratch, monkeypatch):
    requests, ranks = _table(spark, scratch, 3)
    positions = search.request_positions(requests)
    found = lambda: sorted(tuple(r) for r in search.match_tag_leaders(positions, ranks, 2).collect())
    few = found()
    assert few == sorted((q, pos, tag, user) for q in range(3) for pos, tag in ((1, "a"), (2, "b"), (4, "a")) for user in (1, 2))
    monkeypatch.setattr(search, "MAX_BROADCAST_TAGS", 1)
    assert found() == few


def test_candidates_are_scored_where_their_request_is(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "REQUESTS_PER_TASK", 10)
    requests, ranks = _table(spark, scratch, 95)
    positions = search.request_positions(requests)

    def totals():
        candidates = search.distinct_candidates(search.match_tag_leaders(positions, ranks, 50))
        return search.score_candidates(search.candidate_tag_scores(candidates, positions, search.candidate_ranks(positions, ranks, 50)))

    per_task = totals().groupBy(F.spark_partition_id()).agg(F.count_distinct("query_id").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in per_task) == 95 * 50
    assert max(r["n"] for r in per_task) < 30
    scored = sorted(tuple(r) for r in totals().collect())
    assert scored[0] == (0, 1, 300.0)
    monkeypatch.setattr(search, "MAX_BROADCAST_RANKS", 0)
    assert sorted(tuple(r) for r in totals().collect()) == scored


def test_stored_results_are_not_broadcast_for_the_responses(spark, scratch):
    rows = spark.range(2000).selectExpr("id AS query_id", "1 AS position", "7L AS user_id", "9.5D AS match_score", "repeat('x', 5000) AS about_me")
    rows.write.parquet(f"{scratch}/results")
    requests = spark.range(2001).selectExpr("id AS query_id", "array('a') AS tags")
    responses = search.search_response_json(spark.read.parquet(f"{scratch}/results"), requests, [SpecField("AboutMe", "S", "")])
    assert responses.where("json = '{\"users\":[]}'").collect()[0]["query_id"] == 2000
    assert responses.count() == 2001
    assert "Broadcast" not in responses._jdf.queryExecution().executedPlan().toString()


def test_only_unanswered_requests_are_looked_up_again(spark, scratch, monkeypatch):
    folder = write_inputs(
        spark, scratch, users=['<row Id="1" DisplayName="A" />'],
        posts=['<row Id="10" PostTypeId="1" OwnerUserId="1" Tags="&lt;a&gt;" />', '<row Id="11" PostTypeId="1" OwnerUserId="2" Tags="&lt;b&gt;" />'],
        votes=['<row Id="1" PostId="10" VoteTypeId="2" />', '<row Id="2" PostId="11" VoteTypeId="2" />'],
        requests=[(1, ["a"]), (2, ["a", "b"]), (3, ["b"]), (4, ["c"]), (5, [None]), (6, None)],
    )
    asked, positions = [], search.request_positions
    monkeypatch.setattr(search, "request_positions", lambda requests: asked.append(requests) or positions(requests))
    reasons = {r["query_id"]: r["reason"] for r in jobs.unanswered_requests(spark, folder).collect()}
    assert reasons == {3: "no_profile", 4: "no_match", 5: "empty", 6: "empty"}
    assert {r["query_id"] for r in asked[-1].collect()} == set(reasons)
