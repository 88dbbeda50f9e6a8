"""The index build: raw dumps in, ranks table, profiles and exports out.

The dumps are first converted to typed tables (``tagsage.plans.ingest``), each
parsed once with its malformed lines quarantined. The ranking then reads only
the narrow typed columns. A build writes one snapshot folder:

* ``ranks/``          - Parquet ``tag, user_id, score, rank, user_count, percentile``,
  range-partitioned and sorted by tag, so lookups by tag prune files;
* ``profiles_json/``, ``leaderboards_json/``, ``user_tags_json/`` - text files of
  JSON lines, one serving cell per line;

and refers to its typed tables (``profiles``, ``posts``, ``votes``,
``quarantine``), which a direct build writes inside its own folder. The
snapshot counts once its commit marker exists; searches read it instead of
rebuilding.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagsage.operators import profiles, ranking, reputation
from tagsage.plans.concurrent import run_all
from tagsage.plans.ingest import IngestedTables, stored_tables, write_tables
from tagsage.sources import snapshots
from tagsage.sources.lines import read_lines
from tagsage.sources.spec import SpecField, load_schema_spec, spec_fields

# Version of the build's output layout; a stored build of another version is
# rebuilt rather than read.
LAYOUT_VERSION = 4
_TABLES = "tables="


@dataclass(frozen=True)
class IndexBuild:
    """Locations of one build: its own folder and its typed tables."""

    root: str
    tables: IngestedTables

    @property
    def ranks(self) -> str:
        return f"{self.root}/ranks"

    @property
    def profiles_json(self) -> str:
        return f"{self.root}/profiles_json"

    @property
    def leaderboards_json(self) -> str:
        return f"{self.root}/leaderboards_json"

    @property
    def user_tags_json(self) -> str:
        return f"{self.root}/user_tags_json"

    @property
    def quarantine(self) -> str:
        return self.tables.path("quarantine")

    def read_ranks(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.ranks)

    def read_profiles(self, spark: SparkSession) -> DataFrame:
        return self.tables.profiles(spark)

    @staticmethod
    def committed(spark: SparkSession, root: str) -> "IndexBuild":
        first = snapshots.read_note(spark, root).split("\n", 1)[0]
        return IndexBuild(root, IngestedTables(first[len(_TABLES):]))


def index_from_tables(spark: SparkSession, root: str, tables: IngestedTables, fields: list[SpecField],
                      accept_votes: str = "as_downvote", top_n: int = ranking.TOP_N,
                      note: str = "") -> IndexBuild:
    """Rank from typed tables and write the ranks and the three JSON exports
    into ``root``; commit it with a note naming the tables."""
    build = IndexBuild(root, tables)

    def export_profiles() -> None:
        profile_cells = profiles.export_profiles_json(tables.profiles(spark), fields)
        profile_cells.select("value").write.text(build.profiles_json)

    def rank_and_export() -> None:
        scores = reputation.scores_from_rows(tables.posts(spark), tables.votes(spark), accept_votes)
        ranking.tag_percentiles(scores).sortWithinPartitions("tag", "rank").write.parquet(build.ranks)
        stored = build.read_ranks(spark)
        boards = ranking.export_tag_leaderboards_json(ranking.tag_leaderboards(stored, top_n))
        user_tags = ranking.export_user_tags_json(ranking.user_tag_index(stored))
        run_all(
            lambda: boards.select("value").write.text(build.leaderboards_json),
            lambda: user_tags.select("value").write.text(build.user_tags_json),
        )

    # Profiles and the ranking are independent; both exports read the ranks.
    run_all(export_profiles, rank_and_export)
    snapshots.commit(spark, root, f"{_TABLES}{tables.root}\n{note}")
    return build


def build_expertise_index(
    spark: SparkSession,
    out_root: str,
    spec_path: str,
    users_path: str,
    posts_path: str,
    votes_path: str,
    accept_votes: str = "as_downvote",
    top_n: int = ranking.TOP_N,
    line_format: str | None = None,
) -> IndexBuild:
    """Build the index into a new committed snapshot under ``out_root``.

    Dumps may be plain or gzip text files, folders of parts, or Parquet tables
    of lines (``line_format``); results do not depend on how they are split.
    Malformed row lines are quarantined, never fatal.
    """
    fields = spec_fields(load_schema_spec(read_lines(spark, spec_path, line_format)))
    root = snapshots.new_version(out_root)
    dumps = {"users": users_path, "posts": posts_path, "votes": votes_path}
    tables = write_tables(spark, f"{root}/tables", dumps, fields, line_format)
    return index_from_tables(spark, root, tables, fields, accept_votes, top_n)


def stored_index(
    spark: SparkSession,
    spec_path: str,
    users_path: str,
    posts_path: str,
    votes_path: str,
    accept_votes: str = "as_downvote",
    line_format: str | None = None,
) -> IndexBuild:
    """The committed build for these inputs, building it only when none
    matches the inputs' current files (length and modification time).

    Builds live in the session's shared work folder, one folder per input set
    and scoring mode; they share one stored ingest of the dumps.
    """
    paths = [spec_path, users_path, posts_path, votes_path]
    key = hashlib.sha1(
        "\n".join(paths + [accept_votes, str(LAYOUT_VERSION), snapshots.code_version()]).encode()
    ).hexdigest()[:16]
    root = f"{snapshots.work_root(spark)}/index/{key}"
    fingerprint = snapshots.input_fingerprint(spark, paths)
    latest = snapshots.latest_version(spark, root)
    if latest is not None:
        note = snapshots.read_note(spark, latest).split("\n", 1)
        if len(note) == 2 and note[1] == fingerprint:
            return IndexBuild.committed(spark, latest)
    tables = stored_tables(spark, *paths, line_format=line_format)
    fields = spec_fields(load_schema_spec(read_lines(spark, spec_path, line_format)))
    return index_from_tables(
        spark, snapshots.new_version(root), tables, fields, accept_votes, note=fingerprint
    )
