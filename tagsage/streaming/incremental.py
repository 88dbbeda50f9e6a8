"""Structured Streaming jobs that keep the index and serving tables current.

Lines are parsed once into a table of rows, where malformed lines stay with
their reason. What must be remembered between micro-batches is Spark's own
keyed state: vote counts per post, the latest profile per user, the winning
value per cell, and questions and answers that wait for each other. The ranking
follows the changes: every tag they touch is ranked anew in full, since one new
vote can move every percentile of its tag.

Progress lives in the checkpoints. A stopped job resumes where it left off and
counts no line twice. Lateness never drops data: there is no watermark, and
every line counts whenever it arrives. So the state grows with the number of
posts, users and cells, not with the number of votes.

Inputs are folders (or single files) of Parquet tables or text files of
lines; ``files_per_batch`` bounds how many files one micro-batch takes, and
``None`` bounds their size instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsage.operators import parsing, profiles, ranking, reputation, search
from tagsage.sources.cells import classify_cell_lines
from tagsage.sources.spec import SpecField
from tagsage.sources.xmlrows import parse_row_lines, row_lines
from tagsage.streaming.outputs import Outputs, stream_source

TALLY_SCHEMA = "post_id bigint, up bigint, down bigint, accepted bigint"
RANK_SCHEMA = "tag string, user_id bigint, score bigint, rank bigint, user_count bigint, percentile double"
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, load_id bigint"
ADDRESS = ["row_key", "family", "qualifier"]


def _parsed(out: Outputs, name: str, lines: DataFrame, fields: list[str]) -> DataFrame:
    """Parse a stream of dump lines into a table and return a stream over it. A
    malformed line is kept whole, with its ``reason``, and counts nowhere."""
    parsed = parse_row_lines(row_lines(lines), fields)
    kept = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    return out.follow(name, out.add(name, kept).schema)


def _tallies(out: Outputs, votes_path: str, accept_votes: str, files_per_batch: int | None) -> DataFrame:
    lines = stream_source(out.spark, votes_path, files_per_batch=files_per_batch)
    votes = parsing.votes_from_parsed(_parsed(out, "vote_rows", lines, parsing.VOTE_ATTRIBUTES))
    return out.change("tallies", ["post_id"], TALLY_SCHEMA, reputation.tallies_from_votes(votes, accept_votes))


def stream_vote_tallies(spark: SparkSession, votes_path: str, root: str, accept_votes: str = "as_downvote",
                        files_per_batch: int | None = 1) -> DataFrame:
    """Keep per-post tallies current while vote lines arrive; returns the
    current tallies."""
    return _tallies(Outputs(spark, root), votes_path, accept_votes, files_per_batch)


def stream_user_profiles(spark: SparkSession, users_path: str, fields: list[SpecField], root: str,
                         files_per_batch: int | None = 1) -> DataFrame:
    """Upsert typed profiles by user id while user lines arrive; the line of the
    newest file wins. Returns the current profiles."""
    out = Outputs(spark, root)
    source = stream_source(spark, users_path, files_per_batch=files_per_batch)
    lines = source.select("value", F.col("_metadata.file_modification_time").alias("arrived"))
    parsed = _parsed(out, "user_rows", lines, [f.name for f in fields])
    typed = profiles.typed_profiles(parsed, fields, F.col("arrived"))
    columns = profiles.profile_columns(fields)
    last = typed.groupBy(profiles.KEY).agg(F.max(F.struct("arrived", *columns)).alias("_last"))
    current = last.select(*[F.col(f"_last.{c}").alias(c) for c in columns])
    return out.change("profiles", [profiles.KEY], current.schema, current)


def stream_cell_loads(spark: SparkSession, loads_path: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Merge cell batches into the serving table as they arrive; a later load
    replaces a cell and the greatest value wins within a load."""
    out = Outputs(spark, root)
    lines = stream_source(spark, loads_path, "load_id bigint, value string", files_per_batch=files_per_batch)
    cells = out.follow("cell_rows", out.add("cell_rows", classify_cell_lines(lines)).schema)
    best = F.max(F.struct("load_id", "value")).alias("_best")
    merged = cells.where(F.col("reason").isNull()).groupBy(*ADDRESS).agg(best)
    return out.change("cells", ADDRESS, CELL_SCHEMA, merged.select(*ADDRESS, "_best.value", "_best.load_id"))


def _ranks(out: Outputs, changes: DataFrame, skeleton: DataFrame, tallies: DataFrame) -> DataFrame:
    """Rank anew every tag that ``changes`` (``tag`` or ``post_id``) touch."""

    def rerank(batch: DataFrame) -> DataFrame:
        voted = skeleton.join(batch.select("post_id"), "post_id", "left_semi").select("tag")
        touched = voted.union(batch.select("tag"))
        scores = reputation.scores_from_skeleton(skeleton.join(touched, "tag", "left_semi"), tallies)
        return ranking.tag_percentiles(scores)

    return out.change("ranks", ["tag"], RANK_SCHEMA, changes, rerank)


def _voted_posts(out: Outputs) -> DataFrame:
    return out.follow("tallies", TALLY_SCHEMA).select(F.lit(None).cast("string").alias("tag"), "post_id")


def stream_index_refresh(spark: SparkSession, posts: DataFrame, votes_path: str, root: str,
                         accept_votes: str = "as_downvote", files_per_batch: int | None = 1) -> DataFrame:
    """Keep the ranks current as votes stream in against fixed parsed posts;
    returns the current ranks."""
    out = Outputs(spark, root)
    tallies = _tallies(out, votes_path, accept_votes, files_per_batch)
    skeleton = reputation.tagged_post_skeleton(posts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _ranks(out, _voted_posts(out), skeleton, tallies)
    finally:
        skeleton.unpersist()


def stream_index_from_dumps(spark: SparkSession, posts_path: str, votes_path: str, root: str,
                            accept_votes: str = "as_downvote", files_per_batch: int | None = 1) -> DataFrame:
    """Build the ranks incrementally while post and vote lines both stream in,
    in any order: an answer may come before its question and a vote before
    its post, and each counts once both are in. Returns the current ranks."""
    out = Outputs(spark, root)
    lines = stream_source(spark, posts_path, files_per_batch=files_per_batch)
    posts = parsing.posts_from_parsed(_parsed(out, "post_rows", lines, parsing.POST_ATTRIBUTES))
    skeleton = out.add("skeleton", reputation.tagged_post_skeleton(posts))
    tallies = _tallies(out, votes_path, accept_votes, files_per_batch)
    tagged = out.follow("skeleton", skeleton.schema).select("tag", F.lit(None).cast("bigint").alias("post_id"))
    return _ranks(out, tagged.union(_voted_posts(out)), skeleton, tallies)


def stream_search_requests(spark: SparkSession, requests_path: str, ranks: DataFrame, profile_table: DataFrame,
                           root: str, k: int = search.K, top_n: int = ranking.TOP_N,
                           files_per_batch: int | None = 1) -> DataFrame:
    """Answer search requests as they arrive against a fixed index; each batch's
    results are appended, and no request is answered twice. Returns all results
    so far."""
    schema = "query_id bigint, tags array<string>, requested_at timestamp"
    requests = stream_source(spark, requests_path, schema, files_per_batch=files_per_batch).select("query_id", "tags")
    probe = search.search(search.single_request(spark, []), ranks, profile_table, k, top_n)

    def answer(batch: DataFrame) -> DataFrame:
        return search.search(batch, search.ranks_for_requests(batch, ranks), profile_table, k, top_n)

    return Outputs(spark, root).change("results", ["query_id"], probe.schema, requests, answer)
