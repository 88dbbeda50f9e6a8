"""Runnable jobs over a folder of input tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet file per input table: ``user_dump``, ``post_dump`` and ``vote_dump``
(one text line of the XML dump per row, column ``value``), ``user_spec``
(``value``), ``search_requests`` (``query_id, tags, requested_at``),
``tag_vocabulary`` (``tag``) and ``cell_loads`` (``load_id, value``). Each
returns a DataFrame. Jobs that write output put it in a new committed version
folder under the session's shared work folder (``spark.checkpoint.dir``).

The index build is stored once per input set; jobs that need the ranking or
the profiles as a finished table read the stored build instead of
rebuilding it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsage.operators import backtest, cellsearch, evidence, network, parsing, profiles, ranking, reports, reputation, search, serving
from tagsage.plans import datasets, ingest, serving as serving_jobs
from tagsage.plans.index import IndexBuild, stored_index
from tagsage.plans.ingest import IngestedTables, stored_tables
from tagsage.sources import snapshots
from tagsage.sources.cells import parse_cell_lines
from tagsage.sources.lines import DUMP_TABLES, DUMPS, read_dump, read_table, table_path
from tagsage.sources.spec import load_schema_spec, spec_fields
from tagsage.sources.xmlrows import row_lines, well_formed

# Parameters of the registered search and lookup jobs.
TOP_N = ranking.TOP_N
K = search.K
SUGGEST_TEXT = ""
PROFILE_FILTER = {"display_name": "an", "location": "oslo"}
CELL_FAMILY, CELL_QUALIFIER = "Tags_F", "Tags"


class Inputs:
    """Typed views over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def lines(self, dump: str) -> DataFrame:
        return read_dump(self.spark, self.data_dir, dump)

    def path(self, table: str) -> str:
        return table_path(self.data_dir, table)

    def table(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def spec(self) -> DataFrame:
        return load_schema_spec(self.table("user_spec"))

    def fields(self):
        return spec_fields(self.spec())

    def tables(self) -> IngestedTables:
        """The typed tables of this folder's dumps, ingested once and stored."""
        return stored_tables(
            self.spark,
            self.path("user_spec"),
            self.path(DUMP_TABLES["users"]),
            self.path(DUMP_TABLES["posts"]),
            self.path(DUMP_TABLES["votes"]),
            line_format="parquet",
        )

    def posts(self) -> DataFrame:
        return self.tables().posts(self.spark)

    def votes(self) -> DataFrame:
        return self.tables().votes(self.spark)

    def profiles(self) -> DataFrame:
        return self.tables().profiles(self.spark)

    def tallies(self, accept_votes: str = "as_downvote") -> DataFrame:
        return reputation.tallies_from_votes(self.votes(), accept_votes)

    def scored(self, accept_votes: str = "as_downvote") -> DataFrame:
        return reputation.scored_posts(self.posts(), self.votes(), accept_votes)

    def exploded(self) -> DataFrame:
        return reputation.explode_tags(self.scored())

    def scores(self) -> DataFrame:
        return reputation.tag_user_scores(self.exploded())

    def index(self, accept_votes: str = "as_downvote") -> IndexBuild:
        return stored_index(
            self.spark,
            self.path("user_spec"),
            self.path(DUMP_TABLES["users"]),
            self.path(DUMP_TABLES["posts"]),
            self.path(DUMP_TABLES["votes"]),
            accept_votes=accept_votes,
            line_format="parquet",
        )

    def ranks(self) -> DataFrame:
        return self.index().read_ranks(self.spark)

    def stored_profiles(self) -> DataFrame:
        return self.index().read_profiles(self.spark)

    def requests(self) -> DataFrame:
        return self.table("search_requests").select("query_id", "tags")

    def positions(self) -> DataFrame:
        return search.request_positions(self.requests())

    def candidates(self) -> DataFrame:
        return search.distinct_candidates(search.match_tag_leaders(self.positions(), self.ranks(), TOP_N))

    def cell_loads(self) -> DataFrame:
        return self.table("cell_loads").select("load_id", "value")

    def serving_table(self) -> DataFrame:
        """Every cell batch applied in load order, stored once per input set."""
        version = serving_jobs.stored_serving_table(self.spark, self.path("cell_loads"))
        return self.spark.read.parquet(f"{version}/cells")


def _key(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _out(spark: SparkSession, job: str) -> str:
    return f"{snapshots.work_root(spark)}/{job}"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Lines, parsing and the quarantine.

def count_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line of each dump, declaration, root tags and blanks included."""
    i = Inputs(spark, data_dir)
    return _union([reports.count_lines(i.lines(d), d) for d in DUMPS])


def filter_row_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row lines of each dump, leading white space stripped, before parsing."""
    i = Inputs(spark, data_dir)
    frames = [row_lines(i.lines(d)).select(F.lit(d).alias("dump"), "line") for d in DUMPS]
    return _union(frames)


def quarantine_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row lines of all dumps that are not one well-formed row element, with a
    reason, as written to the quarantine of the stored typed tables."""
    return Inputs(spark, data_dir).tables().quarantine(spark)


def parse_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen user attributes of every well-formed user row, as decoded
    text. Malformed lines are in the quarantine of the stored typed tables."""
    i = Inputs(spark, data_dir)
    i.tables()
    return parsing.user_rows(i.lines("users"))


def parse_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts of every type from the stored typed tables: the fields the index
    reads."""
    return Inputs(spark, data_dir).posts()


def parse_vote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed votes of every type from the stored typed tables."""
    return Inputs(spark, data_dir).votes()


def post_attribute_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute of each well-formed post row as a name-to-text map, for exploring
    dumps without a declared schema."""
    return parsing.post_attribute_maps(Inputs(spark, data_dir).lines("posts"))


def profile_dump_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attribute names each dump carries on every row and which on only some, to
    write or check a schema spec."""
    i = Inputs(spark, data_dir)
    return _union([parsing.dump_attribute_profile(i.lines(d), d) for d in DUMPS])


def load_schema_spec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user schema spec as name, type code and default."""
    return Inputs(spark, data_dir).spec()


def project_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profiles, one per user id, from the stored typed tables."""
    return Inputs(spark, data_dir).profiles()


def ingest_dumps_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profiles, posts and votes tables plus a quarantine, written once;
    returns the per-dump line account."""
    i = Inputs(spark, data_dir)
    paths = {d: i.path(DUMP_TABLES[d]) for d in DUMPS}
    _, account = ingest.ingest_dumps(spark, _out(spark, "ingest"), paths, i.fields(), "parquet")
    return account


# Votes and posts.

def filter_scoring_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The votes that feed reputation: accept, up and down votes."""
    return reputation.filter_scoring_votes(Inputs(spark, data_dir).votes())


def vote_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring vote as 0/1 up, down and accepted counters (accept votes count as
    down-votes)."""
    return reputation.vote_indicators(reputation.filter_scoring_votes(Inputs(spark, data_dir).votes()))


def tally_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's scoring votes summed into up, down and accepted counts."""
    return Inputs(spark, data_dir).tallies()


def filter_qa_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and answers among the parsed posts; other post kinds drop out."""
    return reputation.filter_qa_posts(Inputs(spark, data_dir).posts())


def tagged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that carry a Tags attribute; their tags are lent to their answers."""
    return reputation.tagged_questions(Inputs(spark, data_dir).posts())


def parented_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that name a parent question."""
    return reputation.parented_answers(Inputs(spark, data_dir).posts())


def _inherited(i: Inputs) -> DataFrame:
    posts = i.posts()
    return reputation.inherit_question_tags(reputation.parented_answers(posts), reputation.tagged_questions(posts))


def inherit_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers with their question's tags; answers to missing or untagged questions drop
    out."""
    return _inherited(Inputs(spark, data_dir))


def union_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged questions and tag-inheriting answers as one post set, duplicates kept."""
    i = Inputs(spark, data_dir)
    return reputation.union_posts(_inherited(i), reputation.tagged_questions(i.posts()))


def attributable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with both tags and an owner, so their score can be credited to someone."""
    return reputation.attributable_posts(union_posts(spark, data_dir))


def join_post_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributable posts with their vote tallies; posts without a scoring vote vanish."""
    i = Inputs(spark, data_dir)
    return reputation.join_post_votes(attributable_posts(spark, data_dir), i.tallies())


def post_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each voted, attributable post with its score."""
    return Inputs(spark, data_dir).scored()


def preview_answers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` tag-inheriting answers by post id (a top-n report)."""
    return _inherited(Inputs(spark, data_dir)).orderBy("post_id").limit(n)


def dropped_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that inherit no tags and so earn nothing, with the reason, to audit the
    dumps."""
    posts = Inputs(spark, data_dir).posts()
    return reports.dropped_answers(reputation.parented_answers(posts), posts)


def unmatched_vote_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote tallies whose post is not in the post dump: votes that can never score."""
    i = Inputs(spark, data_dir)
    return reports.unmatched_vote_posts(i.tallies(), i.posts())


# Tags and the ranking.

def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence of each scored post, carrying the whole post score."""
    return Inputs(spark, data_dir).exploded()


def tag_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's raw reputation in each tag: the summed post scores."""
    return Inputs(spark, data_dir).scores()


def tag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranks table of the stored build (built once, ordered by tag)."""
    return Inputs(spark, data_dir).ranks()


def build_expertise_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole index (ranks, profiles, JSON exports, quarantine) into a
    new snapshot and return its ranks."""
    return Inputs(spark, data_dir).index().read_ranks(spark)


def build_expertise_index_accept_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index build with accept votes as a 15-point bonus on the answer."""
    return Inputs(spark, data_dir).index("as_bonus").read_ranks(spark)


def top_users_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's ranking cut to its first 100 users."""
    return ranking.top_users_per_tag(Inputs(spark, data_dir).ranks(), TOP_N)


def tag_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One leaderboard per tag: the full user count and the top 100 (percentile, user)
    pairs."""
    return ranking.tag_leaderboards(Inputs(spark, data_dir).ranks(), TOP_N)


def user_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking inverted: every tag of each user with its percentile."""
    return ranking.user_tag_index(Inputs(spark, data_dir).ranks())


def user_raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of each user with the raw summed score."""
    return ranking.user_raw_scores(Inputs(spark, data_dir).scores())


def positive_total_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """User scores of the tags whose total score is above zero."""
    return ranking.positive_total_tags(Inputs(spark, data_dir).scores())


def tag_score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's share of a tag's positive total, in whole basis points, rounded down."""
    return ranking.tag_score_shares(ranking.positive_total_tags(Inputs(spark, data_dir).scores()))


def approx_tag_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of user scores per tag from a quantile sketch,
    to size hot tags."""
    return reports.approx_tag_score_quantiles(Inputs(spark, data_dir).scores())


def approx_users_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per tag from a HyperLogLog sketch, within a few per cent."""
    return reports.approx_users_per_tag(Inputs(spark, data_dir).exploded())


def approx_tag_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored tag occurrences per tag, to find heavy tags before ranking."""
    return reports.approx_tag_post_counts(Inputs(spark, data_dir).exploded())


def tag_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag the search page offers, how many ranked users and leaders it has."""
    i = Inputs(spark, data_dir)
    return reports.tag_vocabulary_coverage(i.table("tag_vocabulary"), i.ranks(), TOP_N)


def user_expertise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per ranked user with a profile: name, number of tags, best tag and total
    score."""
    i = Inputs(spark, data_dir)
    return reports.user_expertise_summary(i.ranks(), i.stored_profiles())


# Exports.

def _read_cells(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(folder).select(F.lit(0).alias("load_id"), "value")
    return parse_cell_lines(lines).select("row_key", "value")


def export_profiles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored build's profile cells: one JSON line per user with its serving
    address."""
    return _read_cells(spark, Inputs(spark, data_dir).index().profiles_json)


def export_tag_leaderboards_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored build's leaderboard cells: one JSON line per tag."""
    return _read_cells(spark, Inputs(spark, data_dir).index().leaderboards_json)


def export_user_tags_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored build's user-tag cells: one JSON line per user."""
    return _read_cells(spark, Inputs(spark, data_dir).index().user_tags_json)


# Search.

def match_tag_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every search request, the leaders (top 100) of each requested tag."""
    i = Inputs(spark, data_dir)
    return search.match_tag_leaders(i.positions(), i.ranks(), TOP_N)


def distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidates of every request: users who lead any requested tag."""
    return Inputs(spark, data_dir).candidates()


def candidate_tag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's percentile in every requested tag, from the uncut ranking."""
    i = Inputs(spark, data_dir)
    positions = i.positions()
    return search.candidate_tag_scores(i.candidates(), positions, search.candidate_ranks(positions, i.ranks(), TOP_N))


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's percentiles summed in request order."""
    return search.score_candidates(candidate_tag_scores(spark, data_dir))


def round_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's total rounded to four places: the match score used for ordering."""
    return search.round_match_scores(score_candidates(spark, data_dir))


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best five candidates of every request, ties broken on the user id as text."""
    return search.top_candidates(round_match_scores(spark, data_dir), K)


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winners of every request with their profiles; winners without one drop out."""
    i = Inputs(spark, data_dir)
    return search.attach_profiles(top_candidates(spark, data_dir), i.stored_profiles())


def search_experts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every search request against the stored index; the results are
    written as a table and as one JSON response per request."""
    i = Inputs(spark, data_dir)
    build = i.index()
    requests = i.requests()
    ranks = search.ranks_for_requests(requests, build.read_ranks(spark))
    results = search.search(requests, ranks, build.read_profiles(spark), K, TOP_N)
    folder = snapshots.new_version(_out(spark, "search_results"))
    results.repartition("query_id").sortWithinPartitions("query_id", "position").write.parquet(f"{folder}/results")
    stored = spark.read.parquet(f"{folder}/results")
    search.search_response_json(stored, requests, i.fields()).write.parquet(f"{folder}/responses")
    snapshots.commit(spark, folder)
    return stored


def search_experts(spark: SparkSession, data_dir: str, tags: list[str] | None = None) -> DataFrame:
    """One search against the stored index. Without ``tags`` it answers the
    tag list of the lowest-numbered search request."""
    i = Inputs(spark, data_dir)
    if tags is None:
        first = i.requests().orderBy("query_id").select("tags").first()
        tags = list(first["tags"] or []) if first else []
    build = i.index()
    return search.search_one(spark, tags, build.read_ranks(spark), build.read_profiles(spark), K, TOP_N)


def search_response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON response per search request with the found profiles and match scores."""
    i = Inputs(spark, data_dir)
    return search.search_response_json(attach_profiles(spark, data_dir), i.requests(), i.fields())


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests that get no result, with the reason, to see which skills lack
    experts."""
    i = Inputs(spark, data_dir)
    answered = attach_profiles(spark, data_dir).select("query_id").distinct().checkpoint()
    # Only the few requests left over need their candidates looked up again.
    positions = search.request_positions(i.requests().join(answered, "query_id", "left_anti"))
    candidates = search.distinct_candidates(search.match_tag_leaders(positions, i.ranks(), TOP_N))
    return search.unanswered_requests(i.requests(), answered, candidates)


def suggest_tags(spark: SparkSession, data_dir: str, text: str = SUGGEST_TEXT,
                 selected: list[str] | None = None) -> DataFrame:
    """Vocabulary tags that contain the typed text, ignoring case, minus those already
    chosen."""
    return search.suggest_tags(Inputs(spark, data_dir).table("tag_vocabulary"), text, selected)


def filter_profiles_any_contains(spark: SparkSession, data_dir: str,
                                 needles: dict[str, str] | None = None) -> DataFrame:
    """Profiles where any named column contains its search text, ignoring case."""
    return profiles.filter_any_contains(Inputs(spark, data_dir).profiles(), PROFILE_FILTER if needles is None else needles)


def lookup_profiles_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every post owner id; owners without a profile give nothing."""
    i = Inputs(spark, data_dir)
    keys = i.posts().select(F.col("owner_id").alias("user_id")).where(F.col("user_id").isNotNull())
    return profiles.lookup_profiles_by_keys(i.profiles(), keys)


# The serving table.

def parse_cell_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address and value of every good JSON cell line of the cell batches.
    Bad lines are in the quarantine of the stored serving snapshot."""
    i = Inputs(spark, data_dir)
    serving_jobs.stored_serving_table(spark, i.path("cell_loads"))
    return parse_cell_lines(i.cell_loads())


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every cell batch in load order into a new serving snapshot."""
    return Inputs(spark, data_dir).serving_table()


def replace_keyed_table(spark: SparkSession, data_dir: str, load_id: int = 1, buckets: int = 3) -> DataFrame:
    """Recreate the serving table from one cell batch, bucketed by row key and grouped
    by family."""
    cells = parse_cell_lines(Inputs(spark, data_dir).cell_loads())
    return serving_jobs.replace_keyed_table(
        spark, "serving_cells", _out(spark, "keyed_tables/serving_cells"), cells, load_id, buckets
    )


def decode_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored leaderboard and user-tag pair lists read back as (tag, user, percentile)
    rows."""
    return serving.decode_score_pairs(Inputs(spark, data_dir).serving_table())


def lookup_cells_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-tag cells of every post owner id."""
    i = Inputs(spark, data_dir)
    keys = i.posts().select(F.col("owner_id").cast("string").alias("row_key")).where(F.col("row_key").isNotNull())
    return serving.lookup_cells_by_keys(i.serving_table(), keys, CELL_FAMILY, CELL_QUALIFIER)


def publish_index_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored build's cells after every earlier cell batch."""
    i = Inputs(spark, data_dir)
    root = f"{_out(spark, 'serving_published')}/{_key(data_dir)}"
    version = serving_jobs.publish_index(spark, root, i.index(), i.cell_loads())
    return spark.read.parquet(f"{version}/cells")


def search_from_serving_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every search request from the stored cells alone, as a live search does;
    the results are written as a table and as one JSON response per request."""
    i = Inputs(spark, data_dir)
    folder = snapshots.new_version(_out(spark, "cell_search"))
    cellsearch.search_cells(i.requests(), i.serving_table()).write.parquet(f"{folder}/results")
    stored = spark.read.parquet(f"{folder}/results")
    cellsearch.cell_responses(stored, i.requests()).write.parquet(f"{folder}/responses")
    snapshots.commit(spark, folder)
    return stored


def audit_serving_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard entries that the users' own cells don't back, with the fault, since the
    kinds of cell are loaded separately and can drift apart."""
    return cellsearch.audit_cells(Inputs(spark, data_dir).serving_table())


def remove_departed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table without the people that the current user dump no longer has. Loads
    only add and replace, so they would stay findable for ever. It is written as a new snapshot."""
    i = Inputs(spark, data_dir)
    folder = snapshots.new_version(_out(spark, "current_cells"))
    serving.remove_departed_users(i.serving_table(), i.profiles()).write.parquet(f"{folder}/cells")
    snapshots.commit(spark, folder)
    return spark.read.parquet(f"{folder}/cells")


def explain_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best posts behind every search result, so that a recruiter can judge the work itself."""
    i = Inputs(spark, data_dir)
    found = evidence.result_evidence(search_experts_batch(spark, data_dir), i.requests(), i.scored())
    rows = well_formed(parsing.parsed_rows(i.lines("posts"), ["Id", "Title"]))
    titles = rows.select(F.col("attrs.Id").cast("bigint").alias("post_id"), F.col("attrs.Title").alias("title"))
    return evidence.with_titles(found, i.posts(), titles)


# Views without votes, and the test of the ranking.

def answer_network_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's authority in each tag by whose questions they answer: a second opinion
    on expertise that needs no votes."""
    return network.network_ranks(network.answer_links(Inputs(spark, data_dir).posts()))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tags go together on questions, to widen a search to neighbouring skills."""
    return network.related_tags(Inputs(spark, data_dir).posts())


def backtest_expert_search(spark: SparkSession, data_dir: str, since: str = "2017-01-01") -> DataFrame:
    """How often a search for a question's tags finds the person whose answer was then
    accepted, per tag. The ranks know nothing from ``since`` on. The outcome of every
    question and the overall hit rate are written too."""
    i = Inputs(spark, data_dir)
    folder = snapshots.new_version(_out(spark, "backtest"))
    posts = i.tables().posts_with_accepted_answers(spark)
    backtest.question_outcomes(posts, i.votes(), since, K, TOP_N).write.parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    backtest.overall_hit_rate(outcomes).write.parquet(f"{folder}/overall")
    snapshots.commit(spark, folder, f"since {since}")
    return backtest.hit_rates(outcomes)


# Dataset utilities.

def repartition_dump(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The post dump rewritten as plain-text parts in a new folder, read back;
    the returned rows are the line report."""
    lines = Inputs(spark, data_dir).lines("posts")
    folder, _ = datasets.repartition_dump(spark, lines, _out(spark, "parts"), n)
    return spark.read.text(folder, lineSep="\n")


def sample_dump_lines(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 0) -> DataFrame:
    """A repeatable sample of vote-dump lines written to a new folder, read back."""
    lines = datasets.occurrence_lines(spark, table_path(data_dir, DUMP_TABLES["votes"]))
    folder, _ = datasets.sample_dump(spark, lines, _out(spark, "samples"), n, seed)
    return spark.read.text(folder, lineSep="\n")


# Further reports.

def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed row lines per dump and reason, to watch dump quality."""
    return reports.quarantine_summary(Inputs(spark, data_dir).tables().quarantine(spark))


def vocabulary_tag_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best experts for every tag the search page offers, each searched as
    a one-tag request: ``tag, position, user_id, match_score, display_name``.
    Offered tags that find nobody give no rows."""
    i = Inputs(spark, data_dir)
    vocabulary = i.table("tag_vocabulary").select("tag")
    requests = vocabulary.select(
        F.xxhash64("tag").alias("query_id"), F.array("tag").alias("tags"), "tag"
    )
    build = i.index()
    found = search.search(requests.select("query_id", "tags"), build.read_ranks(spark),
                          build.read_profiles(spark), K, TOP_N)
    return found.join(requests.select("query_id", "tag"), "query_id").select(
        "tag", "position", "user_id", "match_score", "display_name"
    )


def accept_mode_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each user's rank in a tag moves when accept votes count as a bonus
    on the answer instead of as a down-vote."""
    i = Inputs(spark, data_dir)
    return reports.rank_changes(i.index("as_downvote").read_ranks(spark), i.index("as_bonus").read_ranks(spark))


def recent_rank_changes(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """How the votes of the last ``days`` days, counted back from the newest
    vote, moved each user's rank in a tag. Votes without a date count as old."""
    i = Inputs(spark, data_dir)
    day = F.try_to_timestamp("creation_date").cast("date")
    newest = i.votes().agg(F.max(day)).first()[0]
    recent = F.coalesce(day > F.date_sub(F.lit(newest).cast("date"), days), F.lit(False))
    earlier = ranking.tag_percentiles(reputation.scores_from_rows(i.posts(), i.votes().where(~recent)))
    return reports.rank_changes(earlier, i.ranks())
