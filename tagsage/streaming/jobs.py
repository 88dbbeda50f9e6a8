"""Runnable streaming jobs over a folder of input tables.

Each function takes ``(spark, data_dir)`` like ``tagsage.plans.jobs``, reads
its stream input from the folder, processes everything available, and
returns the table it keeps current. Checkpoints and outputs live under the
session's shared work folder, one folder per input set and library version,
so running a job again resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tagsage.plans.jobs import Inputs
from tagsage.sources import snapshots
from tagsage.streaming import incremental


def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    """One folder per job, input folder and library version: a restart of the
    same version resumes from its checkpoint, while another version of the
    library starts its own stream instead of reading a layout it did not write."""
    key = hashlib.sha1(f"{data_dir}\n{snapshots.code_version()}".encode()).hexdigest()[:16]
    return f"{snapshots.work_root(spark)}/streams/{job}/{key}"


def stream_vote_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-post vote tallies kept current while vote-dump lines stream in."""
    i = Inputs(spark, data_dir)
    return incremental.stream_vote_tallies(spark, i.path("vote_dump"), _root(spark, "vote_tallies", data_dir))


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profiles upserted by user id while user-dump lines stream in."""
    i = Inputs(spark, data_dir)
    return incremental.stream_user_profiles(
        spark, i.path("user_dump"), i.fields(), _root(spark, "user_profiles", data_dir)
    )


def stream_cell_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table kept current while cell batches stream in."""
    i = Inputs(spark, data_dir)
    return incremental.stream_cell_loads(spark, i.path("cell_loads"), _root(spark, "cell_loads", data_dir))


def stream_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranks kept current while votes stream in against the stored posts."""
    i = Inputs(spark, data_dir)
    return incremental.stream_index_refresh(
        spark, i.posts(), i.path("vote_dump"), _root(spark, "index_refresh", data_dir)
    )


def stream_index_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranks built incrementally while post and vote lines both stream in, in
    batches cut by size: each batch costs a round of tasks however small its file is."""
    i = Inputs(spark, data_dir)
    return incremental.stream_index_from_dumps(
        spark, i.path("post_dump"), i.path("vote_dump"), _root(spark, "index_from_dumps", data_dir),
        files_per_batch=None,
    )


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests answered as they stream in, against the stored index. Each
    micro-batch reads the whole index, so batches are cut by size, not by file."""
    i = Inputs(spark, data_dir)
    build = i.index()
    return incremental.stream_search_requests(
        spark, i.path("search_requests"), build.read_ranks(spark), build.read_profiles(spark),
        _root(spark, "search_requests", data_dir), files_per_batch=None,
    )
