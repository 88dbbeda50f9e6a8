"""Shared fixtures: one local Spark session and helpers to write small input
folders that the jobs read."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tagsage-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tagsage-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sample input folders sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tagsage-case-")


USER_SPEC = [
    "DisplayName:S:", "Views:I:0", "DownVotes:I:0", "LastAccessDate:S:", "Reputation:I:0",
    "UpVotes:I:0", "CreationDate:S:", "Id:I:0", "AboutMe:S:", "ProfileImageUrl:S:",
    "WebsiteUrl:S:", "Location:S:", "Age:I:0", "AccountId:I:0",
]


def write_inputs(spark, folder: str, users=(), posts=(), votes=(), requests=(), vocabulary=(),
                 cells=(), spec=USER_SPEC) -> str:
    """Write one Parquet table per input into ``folder`` and return it."""
    def lines(name, values):
        spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )

    lines("user_dump", users)
    lines("post_dump", posts)
    lines("vote_dump", votes)
    lines("user_spec", spec)
    spark.createDataFrame(
        [(q, t) for q, t in requests], "query_id bigint, tags array<string>"
    ).selectExpr("query_id", "tags", "timestamp'2015-01-01 00:00:00' + make_interval(0,0,0,0,0,0,query_id) AS requested_at").coalesce(1).write.parquet(
        f"{folder}/search_requests.parquet"
    )
    spark.createDataFrame([(t,) for t in vocabulary], "tag string").coalesce(1).write.parquet(
        f"{folder}/tag_vocabulary.parquet"
    )
    spark.createDataFrame(list(cells), "load_id bigint, value string").coalesce(1).write.parquet(
        f"{folder}/cell_loads.parquet"
    )
    return folder
