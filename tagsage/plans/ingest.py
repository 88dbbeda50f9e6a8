"""Convert the raw dumps into typed Parquet tables once.

Later jobs then read narrow typed columns instead of parsing XML again: the
posts dump is by far the largest input, and its typed columns are a small
fraction of it. Each dump is parsed once; the parse is persisted because it
feeds both the typed table and the quarantine. Output goes to a new committed
version folder, so a rerun after a stop replaces partial output instead of
appending to it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsage.functions.columns import leading_ws_stripped
from tagsage.operators import parsing, profiles
from tagsage.plans.concurrent import run_all
from tagsage.sources import snapshots
from tagsage.sources.lines import DUMPS, read_lines
from tagsage.sources.spec import SpecField, load_schema_spec, spec_fields
from tagsage.sources.xmlrows import is_row_line, parse_row_lines, row_lines

# Version of the typed tables' layout; stored tables of another version are
# rebuilt rather than read.
LAYOUT_VERSION = 3

OUTPUT = {"users": "profiles", "posts": "posts", "votes": "votes"}


@dataclass(frozen=True)
class IngestedTables:
    """Locations of one committed ingest."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def posts(self, spark: SparkSession) -> DataFrame:
        return self.posts_with_accepted_answers(spark).drop("accepted_answer_id")

    def posts_with_accepted_answers(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "posts")

    def votes(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "votes")

    def profiles(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "profiles")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "quarantine").select("dump", "line", "reason")


def line_account(lines: DataFrame, dump: str) -> DataFrame:
    """``dump, lines, row_lines`` in one pass without parsing."""
    row = is_row_line(leading_ws_stripped("value"))
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(row, True)).alias("row_lines"),
    ).select(F.lit(dump).alias("dump"), "lines", "row_lines")


def write_tables(spark: SparkSession, root: str, paths: dict[str, str], fields: list[SpecField],
                 line_format: str | None = None, note: str = "") -> IngestedTables:
    """Parse each dump once and write ``profiles``, ``posts``, ``votes`` and
    ``quarantine`` (partitioned by dump) into ``root``, then commit it."""
    attrs = {
        "users": [f.name for f in fields],
        "posts": [*parsing.POST_ATTRIBUTES, "AcceptedAnswerId"],
        "votes": parsing.VOTE_ATTRIBUTES,
    }
    # Profiles are range-partitioned and sorted by id, so lookups by id skip
    # files and row groups whose id range cannot match.
    typed = {
        "users": lambda p: profiles.profiles_from_parsed(p, fields)
        .repartitionByRange(profiles.KEY)
        .sortWithinPartitions(profiles.KEY),
        "posts": parsing.posts_with_accepted_answers,
        "votes": parsing.votes_from_parsed,
    }

    def convert(dump: str) -> None:
        lines = read_lines(spark, paths[dump], line_format)
        # The parse feeds two outputs, so it is persisted; the line text is
        # kept only where the quarantine needs it.
        parsed = parse_row_lines(row_lines(lines), attrs[dump]).select(
            "attrs", "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed[dump](parsed).write.parquet(f"{root}/{OUTPUT[dump]}")
            bad = parsed.where(F.col("reason").isNotNull()).select(F.lit(dump).alias("dump"), "line", "reason")
            bad.write.parquet(f"{root}/quarantine/dump={dump}")
        finally:
            parsed.unpersist()

    # The three dumps are independent, so their jobs run side by side.
    run_all(*[lambda d=d: convert(d) for d in DUMPS])
    snapshots.commit(spark, root, note)
    return IngestedTables(root)


def ingest_dumps(spark: SparkSession, out_root: str, paths: dict[str, str], fields: list[SpecField],
                 line_format: str | None = None) -> tuple[IngestedTables, DataFrame]:
    """Write the typed tables into a new version under ``out_root`` and return
    them with the per-dump account ``dump, lines, skipped, quarantined,
    parsed`` (lines = skipped + quarantined + parsed).

    ``paths`` maps ``users``, ``posts`` and ``votes`` to dump locations.
    """
    tables = write_tables(spark, snapshots.new_version(out_root), paths, fields, line_format)
    accounts = [line_account(read_lines(spark, paths[d], line_format), d) for d in DUMPS]
    account = accounts[0].unionByName(accounts[1]).unionByName(accounts[2])
    quarantined = tables.quarantine(spark).groupBy("dump").agg(F.count(F.lit(1)).alias("quarantined"))
    result = account.join(quarantined, "dump", "left").select(
        "dump",
        F.col("lines").cast("bigint"),
        (F.col("lines") - F.col("row_lines")).cast("bigint").alias("skipped"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        (F.col("row_lines") - F.coalesce("quarantined", F.lit(0))).cast("bigint").alias("parsed"),
    )
    return tables, result


def stored_tables(spark: SparkSession, spec_path: str, users_path: str, posts_path: str, votes_path: str,
                  line_format: str | None = None) -> IngestedTables:
    """The committed typed tables for these dumps, ingesting them only when
    none match the inputs' current files (length and modification time)."""
    paths = [spec_path, users_path, posts_path, votes_path]
    key = hashlib.sha1("\n".join(paths + [str(LAYOUT_VERSION), snapshots.code_version()]).encode()).hexdigest()[:16]
    root = f"{snapshots.work_root(spark)}/tables/{key}"
    fingerprint = snapshots.input_fingerprint(spark, paths)
    latest = snapshots.latest_version(spark, root)
    if latest is not None and snapshots.read_note(spark, latest) == fingerprint:
        return IngestedTables(latest)
    fields = spec_fields(load_schema_spec(read_lines(spark, spec_path, line_format)))
    version = snapshots.new_version(root)
    dumps = {"users": users_path, "posts": posts_path, "votes": votes_path}
    return write_tables(spark, version, dumps, fields, line_format, fingerprint)
