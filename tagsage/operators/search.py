"""Expert search: from requested skill lists to the best people.

A request is ``(query_id, tags)`` with an ordered tag list; repeats count.
The search has two stages. A candidate leads some requested tag (rank <=
``top_n``). Each candidate is then scored on every requested tag from the
uncut ranking, summing percentiles in request order. The total is rounded to
four places before ordering; ties break on the user id as text, descending
(so ``'9'`` beats ``'10'``). The best ``k`` are kept, and only then are
profiles joined: a winner without a profile disappears and nobody moves up.

One request and a table of requests run the same plan, keyed by ``query_id``;
each request's answer never depends on the other requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsage.functions.columns import round4
from tagsage.operators.profiles import KEY, profile_json_fields
from tagsage.operators.ranking import TOP_N
from tagsage.sources.spec import SpecField

K = 5
# Requests that one task answers; each may have TOP_N candidates per tag.
REQUESTS_PER_TASK = 2_000
# Most tags whose leaders are broadcast, at up to TOP_N user ids each.
MAX_BROADCAST_TAGS = 200_000
# Most ranks of candidates that are broadcast, about 100 bytes each.
MAX_BROADCAST_RANKS = 2_000_000


def request_positions(requests: DataFrame) -> DataFrame:
    """``query_id, pos, tag``: one row per element of each request's tag list,
    ``pos`` 1-based. A null list gives nothing; a null element matches nothing.

    A request is a short row but has hundreds of candidates, so the requests are
    dealt to as many tasks as their number asks for, not their size in bytes."""
    tasks = max(1, -(-requests.count() // REQUESTS_PER_TASK))
    return requests.repartition(tasks, "query_id").select(
        "query_id", F.posexplode("tags").alias("_p", "tag")
    ).select("query_id", (F.col("_p") + 1).cast("int").alias("pos"), "tag")


def match_tag_leaders(positions: DataFrame, ranks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """``query_id, pos, tag, user_id`` for each requested position and leader of
    its tag.

    The leaders go to the requests as one row per tag, never the other way round:
    a request grows a hundredfold here, so it has to stay in the task it was dealt to."""
    leaders = ranks.where(F.col("rank") <= top_n).groupBy("tag").agg(F.collect_list("user_id").alias("_users"))
    # One short list per tag is small, but the number of tags is checked before they are broadcast.
    small = leaders.count() <= MAX_BROADCAST_TAGS
    matched = positions.join(leaders.hint("broadcast" if small else "merge"), "tag")
    return matched.select("query_id", "pos", "tag", F.explode("_users").alias("user_id"))


def distinct_candidates(leaders: DataFrame) -> DataFrame:
    """``query_id, user_id``: users who lead any requested tag of a request."""
    return leaders.select("query_id", "user_id").distinct()


def candidate_ranks(positions: DataFrame, ranks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """``tag, user_id, percentile``: the ranks that candidates are scored on, those of
    requested tags held by people who lead one.

    Their number depends on how many tags there are, not on how many people or
    requests. So they go to the requests, while the candidates, hundreds for each
    request and often the same few people, stay in the task of their request."""
    requested = ranks.join(positions.select("tag").distinct(), "tag", "left_semi")
    leaders = requested.where(F.col("rank") <= top_n).select("user_id").distinct()
    needed = requested.join(leaders, "user_id", "left_semi").select("tag", "user_id", "percentile")
    return F.broadcast(needed) if needed.count() <= MAX_BROADCAST_RANKS else needed


def candidate_tag_scores(candidates: DataFrame, positions: DataFrame, ranks: DataFrame) -> DataFrame:
    """``query_id, user_id, pos, percentile`` for each candidate and requested
    position the candidate is ranked in, below the cut too. ``ranks`` are best
    narrowed by ``candidate_ranks``.

    Candidates are paired with their own request's positions first, so the
    join with ``ranks`` is on (tag, user_id) and never fans out over a tag. Both
    are dealt by request already, so that pairing moves no rows.
    """
    wanted = candidates.join(positions.where(F.col("tag").isNotNull()).hint("shuffle_hash"), "query_id")
    return wanted.join(ranks.select("tag", "user_id", "percentile"), ["tag", "user_id"]).select(
        "query_id", "user_id", "pos", "percentile"
    )


def score_candidates(tag_scores: DataFrame) -> DataFrame:
    """``query_id, user_id, total``: 0.0 plus each percentile in ascending
    ``pos``, in double arithmetic (the fixed order makes the sum repeatable)."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "percentile")))
    grouped = tag_scores.groupBy("query_id", "user_id").agg(ordered.alias("_parts"))
    total = F.aggregate("_parts", F.lit(0.0).cast("double"), lambda acc, p: acc + p["percentile"])
    return grouped.select("query_id", "user_id", total.alias("total"))


def round_match_scores(totals: DataFrame) -> DataFrame:
    """``query_id, user_id, total, match_score`` with the total rounded to four places."""
    return totals.select("query_id", "user_id", "total", round4("total").alias("match_score"))


def top_candidates(rounded: DataFrame, k: int = K) -> DataFrame:
    """``query_id, position, user_id, match_score``: the best ``k`` of each request."""
    order = Window.partitionBy("query_id").orderBy(
        F.col("match_score").desc(), F.col("user_id").cast("string").desc()
    )
    ranked = rounded.withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select(
        "query_id", F.col("position").cast("int"), "user_id", "match_score"
    )


def attach_profiles(top: DataFrame, profiles: DataFrame) -> DataFrame:
    """Winners with their profiles; ``position`` is unchanged, so gaps may appear."""
    others = [c for c in profiles.columns if c != KEY]
    p = profiles.select(F.col(KEY).alias("user_id"), *others)
    return top.join(p, "user_id").select("query_id", "position", "user_id", "match_score", *others)


def search(requests: DataFrame, ranks: DataFrame, profiles: DataFrame,
           k: int = K, top_n: int = TOP_N) -> DataFrame:
    """Answer every row of ``requests(query_id, tags)``: ``attach_profiles`` rows."""
    positions = request_positions(requests)
    candidates = distinct_candidates(match_tag_leaders(positions, ranks, top_n))
    totals = score_candidates(candidate_tag_scores(candidates, positions, candidate_ranks(positions, ranks, top_n)))
    return attach_profiles(top_candidates(round_match_scores(totals), k), profiles)


def single_request(spark, tags: list[str], query_id: int = 0) -> DataFrame:
    """A one-row request table for one ordered tag list."""
    return spark.createDataFrame([(query_id, list(tags))], "query_id bigint, tags array<string>")


def search_one(spark, tags: list[str], ranks: DataFrame, profiles: DataFrame,
               k: int = K, top_n: int = TOP_N, query_id: int = 0) -> DataFrame:
    """Answer one ordered tag list; the same rows as ``search`` on a one-row
    request table. The tags are known up front, so the ranks are filtered by
    them before the plan runs: with ranks stored sorted by tag, Parquet skips
    every row group of other tags."""
    wanted = sorted({t for t in tags if t is not None})
    narrowed = ranks.where(F.col("tag").isin(wanted)) if wanted else ranks.where(F.lit(False))
    return search(single_request(spark, tags, query_id), narrowed, profiles, k, top_n)


# Most distinct tags a request table may name for the ranks scan to be pruned
# by a literal list; beyond it the whole ranking is joined.
MAX_PRUNING_TAGS = 10_000


def ranks_for_requests(requests: DataFrame, ranks: DataFrame, max_tags: int = MAX_PRUNING_TAGS) -> DataFrame:
    """The ranks narrowed to the tags the requests name, when they name at
    most ``max_tags`` distinct tags; with ranks stored sorted by tag, Parquet
    then reads only those tags' row groups. The tag list is counted before it
    is collected."""
    named = requests.select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull()).distinct()
    tags = [r["tag"] for r in named.limit(max_tags + 1).collect()]
    if len(tags) > max_tags:
        return ranks
    return ranks.where(F.col("tag").isin(sorted(tags))) if tags else ranks.where(F.lit(False))


def search_response_json(results: DataFrame, requests: DataFrame, fields: list[SpecField]) -> DataFrame:
    """``query_id, json``: ``{"users": [...]}`` per request, profiles under their
    spec names plus ``match_score``, best first; ``[]`` when nothing was found."""
    entry = F.struct(*profile_json_fields(fields), F.col("match_score"))
    grouped = results.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("position"), entry.alias("_u")))).alias("_r")
    )
    users = F.coalesce(F.transform("_r", lambda r: r["_u"]), F.array())
    # Requests find the same few people, so stored results are far smaller as files than in memory. Never broadcast them.
    found = requests.select("query_id").join(grouped.hint("merge"), "query_id", "left")
    return found.select("query_id", F.to_json(F.struct(users.alias("users"))).alias("json"))


def unanswered_requests(requests: DataFrame, results: DataFrame, candidates: DataFrame) -> DataFrame:
    """``query_id, reason`` for requests without a result: ``empty`` (no tag),
    ``no_match`` (no candidate) or ``no_profile`` (no winner has a profile)."""
    missing = requests.join(results.select("query_id").distinct(), "query_id", "left_anti")
    matched = candidates.select("query_id").distinct().withColumn("_matched", F.lit(True))
    has_tag = F.coalesce(F.exists("tags", lambda t: t.isNotNull()), F.lit(False))
    reason = (
        F.when(~has_tag, F.lit("empty"))
        .when(F.col("_matched").isNull(), F.lit("no_match"))
        .otherwise(F.lit("no_profile"))
    )
    return missing.join(matched, "query_id", "left").select("query_id", reason.alias("reason"))


def suggest_tags(vocabulary: DataFrame, text: str, selected: list[str] | None = None) -> DataFrame:
    """Vocabulary tags whose lower-case form contains the lower-cased text,
    minus those already chosen (exact comparison)."""
    hit = F.lower(F.col("tag")).contains(F.lower(F.lit(text)))
    out = vocabulary.where(hit)
    if selected:
        out = out.where(~F.col("tag").isin(list(selected)))
    return out.select("tag")
