"""Typed rows from dump lines.

All functions take ``DataFrame[value]`` (raw lines of one dump) and keep only
well-formed row lines; ``quarantine`` returns the rest. Values are decoded by
the XML parser and never trimmed; an absent attribute is null and an empty one
``''``. Each copy of a repeated line gives a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsage.functions.columns import snake_case
from tagsage.sources.xmlrows import (
    ATTRIBUTE,
    ATTRIBUTE_NAME,
    XML_OPTIONS,
    malformed,
    parse_row_lines,
    row_lines,
    well_formed,
)

# The user attributes a user row carries, in the spec's order.
USER_ATTRIBUTES = [
    "Id", "DisplayName", "Views", "DownVotes", "LastAccessDate", "Reputation", "UpVotes",
    "CreationDate", "AboutMe", "ProfileImageUrl", "WebsiteUrl", "Location", "Age", "AccountId",
]
POST_ATTRIBUTES = ["Id", "PostTypeId", "ParentId", "OwnerUserId", "Tags", "CreationDate"]
VOTE_ATTRIBUTES = ["Id", "PostId", "VoteTypeId", "UserId", "BountyAmount", "CreationDate"]


def parsed_rows(lines: DataFrame, fields: list[str], match: str = "prefix") -> DataFrame:
    """Row lines of a dump with ``attrs`` and ``reason``, parsed once."""
    return parse_row_lines(row_lines(lines, match), fields)


def quarantine(lines: DataFrame, dump: str, fields: list[str] | None = None) -> DataFrame:
    """Malformed row lines: ``dump, line, reason``."""
    p = parsed_rows(lines, fields or ["Id"])
    return malformed(p).select(F.lit(dump).alias("dump"), "line", "reason")


def user_rows(lines: DataFrame) -> DataFrame:
    """The fourteen user attributes as decoded strings, in snake case."""
    p = well_formed(parsed_rows(lines, USER_ATTRIBUTES))
    return p.select(*[F.col(f"attrs.{a}").alias(snake_case(a)) for a in USER_ATTRIBUTES])


def post_rows(lines: DataFrame) -> DataFrame:
    """``post_id, post_type, parent_id, owner_id, tags, creation_date`` of every post type."""
    return posts_from_parsed(parsed_rows(lines, POST_ATTRIBUTES))


def posts_with_accepted_answers(parsed: DataFrame) -> DataFrame:
    """Typed posts with ``accepted_answer_id``, from rows parsed with that attribute too."""
    accepted = F.col("attrs.AcceptedAnswerId").cast("bigint").alias("accepted_answer_id")
    return posts_from_parsed(parsed, accepted)


def posts_from_parsed(parsed: DataFrame, *more: Column) -> DataFrame:
    """Typed posts from parsed post row lines (``attrs`` and ``reason``)."""
    p = well_formed(parsed)
    a = "attrs."
    return p.select(
        F.col(a + "Id").cast("bigint").alias("post_id"),
        F.col(a + "PostTypeId").alias("post_type"),
        F.col(a + "ParentId").cast("bigint").alias("parent_id"),
        F.col(a + "OwnerUserId").cast("bigint").alias("owner_id"),
        F.col(a + "Tags").alias("tags"),
        F.col(a + "CreationDate").alias("creation_date"),
        *more,
    )


def vote_rows(lines: DataFrame) -> DataFrame:
    """``vote_id, post_id, vote_type, user_id, bounty_amount, creation_date``; the
    type stays text."""
    return votes_from_parsed(parsed_rows(lines, VOTE_ATTRIBUTES))


def votes_from_parsed(parsed: DataFrame) -> DataFrame:
    """Typed votes from parsed vote row lines (``attrs`` and ``reason``)."""
    p = well_formed(parsed)
    a = "attrs."
    return p.select(
        F.col(a + "Id").cast("bigint").alias("vote_id"),
        F.col(a + "PostId").cast("bigint").alias("post_id"),
        F.col(a + "VoteTypeId").alias("vote_type"),
        F.col(a + "UserId").cast("bigint").alias("user_id"),
        F.col(a + "BountyAmount").cast("bigint").alias("bounty_amount"),
        F.col(a + "CreationDate").alias("creation_date"),
    )


def post_attribute_maps(lines: DataFrame) -> DataFrame:
    """``post_id, attributes``: every attribute of a well-formed post row as a
    name-to-text map, with no declared schema. Names that differ in case are
    different; values are decoded and stay text (``'007'``).

    Each attribute is first written as an element ``<a n="name" v="value"/>``, so one
    parse reads them all into one list, whatever their names are.
    """
    p = well_formed(parsed_rows(lines, ["Id"]))
    elements = F.regexp_replace("line", ATTRIBUTE, '<a n="$1" v=$2/>')
    row = F.regexp_replace(F.regexp_replace(elements, "^<row", "<row>"), r"(?:/>|></row[ \t\r\n]*>)[ \t\r\n]*$", "</row>")
    read = F.from_xml(row, "a array<struct<n: string, v: string>>", XML_OPTIONS)
    one = p.select(F.inline(F.array(F.struct(F.col("attrs.Id").cast("bigint").alias("post_id"), read["a"].alias("_a")))))
    return one.select("post_id", F.map_from_arrays("_a.n", "_a.v").alias("attributes"))


def dump_attribute_profile(lines: DataFrame, dump: str) -> DataFrame:
    """``dump, attribute, row_count, required`` over the well-formed lines that
    contain ``<row Id=`` anywhere (the profiler's looser test)."""
    p = well_formed(parsed_rows(lines, ["Id"], match="contains"))
    names = F.array_distinct(F.regexp_extract_all("line", F.lit(ATTRIBUTE_NAME), 1))
    # A null element per row counts the rows in the same aggregation.
    with_marker = F.concat(names, F.array(F.lit(None).cast("string")))
    counts = (
        p.select(F.explode(with_marker).alias("attribute"))
        .groupBy("attribute")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    # The aggregate has one row per attribute name, so a global window is small.
    rows = F.max(F.when(F.col("attribute").isNull(), F.col("row_count"))).over(Window.partitionBy())
    return counts.select("attribute", "row_count", rows.alias("rows")).where(
        F.col("attribute").isNotNull()
    ).select(
        F.lit(dump).alias("dump"),
        "attribute",
        "row_count",
        (F.col("row_count") == F.col("rows")).alias("required"),
    )
