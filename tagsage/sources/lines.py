"""Reading dumps as text lines.

A dump is read as ``DataFrame[value string]``, one row per line. Plain text,
gzip files and folders of parts all go through ``spark.read.text``; a Parquet
table of lines (a ``value`` column) is read as it is. Gzip files cannot be
split, so a large gzip dump should first be rewritten with
``tagsage.plans.datasets.repartition_dump``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The three dumps, under the names the outputs use, and their input tables.
DUMPS = ("users", "posts", "votes")
DUMP_TABLES = {"users": "user_dump", "posts": "post_dump", "votes": "vote_dump"}


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """All lines of a dump, empty and repeated ones included.

    ``fmt`` is ``"text"`` or ``"parquet"``; by default a path ending in
    ``.parquet`` is read as Parquet and anything else as text.
    """
    if fmt is None:
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        return spark.read.parquet(path).select("value")
    if fmt == "text":
        return spark.read.text(path)
    raise ValueError(f"unknown line format {fmt!r}")


def table_path(data_dir: str, table: str) -> str:
    """Location of one input table in a folder that holds one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_dump(spark: SparkSession, data_dir: str, dump: str) -> DataFrame:
    """Lines of ``users``, ``posts`` or ``votes`` from an input folder."""
    return read_lines(spark, table_path(data_dir, DUMP_TABLES[dump]), "parquet")
