"""From parsed votes and posts to scored posts and per-tag user scores.

Scoring rules:

* only accept (``'1'``), up (``'2'``) and down (``'3'``) votes count;
* a question scores ``5*up - 2*down``; an answer ``10*up - 2*down + 15*accepted``;
* with ``accept_votes='as_downvote'`` (the default) an accept vote is tallied
  as a down-vote, so acceptance costs 2 points; ``'as_bonus'`` tallies it as an
  acceptance instead;
* answers take their question's tags, and every tag occurrence of a post is
  credited with the whole post score.

Joins and unions keep every copy of a repeated input row, as relational
operators do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsage.functions.columns import split_tags

ACCEPT_VOTES = ("as_downvote", "as_bonus")


@dataclass(frozen=True)
class Weights:
    """Points per up-vote (questions, answers), per down-vote and per acceptance."""

    question_up: int = 5
    answer_up: int = 10
    down: int = 2
    accepted: int = 15


def filter_scoring_votes(votes: DataFrame) -> DataFrame:
    """``vote_id, post_id, vote_type`` of accept, up and down votes."""
    return votes.where(F.col("vote_type").isin("1", "2", "3")).select("vote_id", "post_id", "vote_type")


def vote_indicators(scoring: DataFrame, accept_votes: str = "as_downvote") -> DataFrame:
    """``post_id, up, down, accepted`` as 0/1 ints, exactly one 1 per vote."""
    if accept_votes not in ACCEPT_VOTES:
        raise ValueError(f"accept_votes must be one of {ACCEPT_VOTES}")
    t = F.col("vote_type")
    accept_is_down = accept_votes == "as_downvote"
    down = (t == "3") | (t == "1") if accept_is_down else (t == "3")
    accepted = F.lit(False) if accept_is_down else (t == "1")
    return scoring.select(
        "post_id",
        (t == "2").cast("int").alias("up"),
        down.cast("int").alias("down"),
        accepted.cast("int").alias("accepted"),
    )


def tally_votes(indicators: DataFrame) -> DataFrame:
    """``post_id, up, down, accepted`` summed per post. The aggregation is
    partial per task first, so a post holding a tenth of all votes costs one
    row per task in the shuffle."""
    return indicators.groupBy("post_id").agg(
        F.sum("up").cast("bigint").alias("up"),
        F.sum("down").cast("bigint").alias("down"),
        F.sum("accepted").cast("bigint").alias("accepted"),
    )


def tallies_from_votes(votes: DataFrame, accept_votes: str = "as_downvote") -> DataFrame:
    """Parsed votes to per-post tallies: filter, indicators, sums."""
    return tally_votes(vote_indicators(filter_scoring_votes(votes), accept_votes))


def filter_qa_posts(posts: DataFrame) -> DataFrame:
    """Questions (``'1'``) and answers (``'2'``)."""
    return posts.where(F.col("post_type").isin("1", "2")).select(
        "post_id", "post_type", "parent_id", "owner_id", "tags"
    )


def tagged_questions(posts: DataFrame) -> DataFrame:
    """``post_id, owner_id, tags`` of questions with a Tags attribute (empty counts)."""
    return posts.where((F.col("post_type") == "1") & F.col("tags").isNotNull()).select(
        "post_id", "owner_id", "tags"
    )


def parented_answers(posts: DataFrame) -> DataFrame:
    """``post_id, parent_id, owner_id, tags`` of answers that name a parent."""
    return posts.where((F.col("post_type") == "2") & F.col("parent_id").isNotNull()).select(
        "post_id", "parent_id", "owner_id", "tags"
    )


def inherit_question_tags(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """``post_id, parent_id, owner_id, tags``: each answer with its question's
    tags (its own are ignored). Answers to missing or untagged questions drop
    out. A question with very many answers is a skewed join key, which the
    adaptive skew-join split handles."""
    q = questions.select(F.col("post_id").alias("parent_id"), F.col("tags").alias("q_tags"))
    a = answers.select("post_id", "parent_id", "owner_id")
    return a.join(q, "parent_id", "inner").select(
        "post_id", "parent_id", "owner_id", F.col("q_tags").alias("tags")
    )


def union_posts(inherited: DataFrame, questions: DataFrame) -> DataFrame:
    """``post_id, post_type, owner_id, tags``: tag-inheriting answers and tagged
    questions, duplicates kept."""
    a = inherited.select("post_id", F.lit("2").alias("post_type"), "owner_id", "tags")
    q = questions.select("post_id", F.lit("1").alias("post_type"), "owner_id", "tags")
    return a.unionByName(q)


def attributable_posts(posts: DataFrame) -> DataFrame:
    """Posts with both tags and an owner, so their score can be credited."""
    return posts.where(F.col("tags").isNotNull() & F.col("owner_id").isNotNull())


def join_post_votes(posts: DataFrame, tallies: DataFrame) -> DataFrame:
    """Attributable posts with their tallies; posts without a scoring vote
    vanish and tallies of unknown posts are ignored."""
    return posts.join(tallies, "post_id", "inner").select(
        "post_id", "post_type", "owner_id", "tags", "up", "down", "accepted"
    )


def post_score(weights: Weights = Weights()):
    """The score of a post row with ``post_type, up, down, accepted``."""
    up, down, acc = F.col("up"), F.col("down"), F.col("accepted")
    question = up * weights.question_up - down * weights.down
    answer = up * weights.answer_up - down * weights.down + acc * weights.accepted
    score = F.when(F.col("post_type") == "1", question).when(F.col("post_type") == "2", answer)
    return score.cast("bigint")


def post_reputation(voted: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """``post_id, post_type, owner_id, tags, score``."""
    return voted.select("post_id", "post_type", "owner_id", "tags", post_score(weights).alias("score"))


def explode_tags(scored: DataFrame) -> DataFrame:
    """``post_id, tag, user_id, score``: one row per tag occurrence of a post."""
    return scored.select(
        "post_id",
        F.explode(split_tags("tags")).alias("tag"),
        F.col("owner_id").alias("user_id"),
        "score",
    )


def tag_user_scores(exploded: DataFrame) -> DataFrame:
    """``tag, user_id, score``: the sum per (tag, user). Partial aggregation
    runs before the shuffle, so a hot tag or a hot owner stays cheap."""
    return exploded.groupBy("tag", "user_id").agg(F.sum("score").cast("bigint").alias("score"))


def scored_posts(posts: DataFrame, votes: DataFrame, accept_votes: str = "as_downvote",
                 weights: Weights = Weights()) -> DataFrame:
    """Parsed posts and votes to ``post_reputation`` rows."""
    questions = tagged_questions(posts)
    inherited = inherit_question_tags(parented_answers(posts), questions)
    candidates = attributable_posts(union_posts(inherited, questions))
    voted = join_post_votes(candidates, tallies_from_votes(votes, accept_votes))
    return post_reputation(voted, weights)


def scores_from_rows(posts: DataFrame, votes: DataFrame, accept_votes: str = "as_downvote") -> DataFrame:
    """Parsed posts and votes to ``tag_user_scores`` rows."""
    return tag_user_scores(explode_tags(scored_posts(posts, votes, accept_votes)))


def _skeleton_rows(inherited: DataFrame, questions: DataFrame) -> DataFrame:
    a = inherited.select("post_id", "parent_id", F.lit("2").alias("post_type"), "owner_id", "tags")
    q = questions.select(
        "post_id", F.lit(None).cast("bigint").alias("parent_id"), F.lit("1").alias("post_type"), "owner_id", "tags"
    )
    both = attributable_posts(a.unionByName(q))
    return both.select(
        "post_id", "parent_id", "post_type", "owner_id", F.explode(split_tags("tags")).alias("tag")
    )


def tagged_post_skeleton(posts: DataFrame) -> DataFrame:
    """``post_id, parent_id, post_type, owner_id, tag``: every tag occurrence of
    every attributable question and tag-inheriting answer, before votes.

    Incremental jobs keep this and join it with changing tallies; ``parent_id``
    (null on questions) tells which answers a question lends its tags to. It works
    on a stream of posts too: each answer comes out once its question is there.
    """
    questions = tagged_questions(posts)
    return _skeleton_rows(inherit_question_tags(parented_answers(posts), questions), questions)


def scores_from_skeleton(skeleton: DataFrame, tallies: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """``tag, user_id, score`` from a post skeleton and current tallies."""
    voted = skeleton.join(tallies, "post_id")
    per_post = voted.select("tag", F.col("owner_id").alias("user_id"), post_score(weights).alias("score"))
    return tag_user_scores(per_post)
