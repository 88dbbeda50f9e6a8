"""Streaming jobs over many micro-batches: lines arrive shuffled and split
over files, the job stops midway and resumes, and the final tables equal the
batch jobs' results."""

from __future__ import annotations

import os
import random

import pytest

from tagsage.plans import jobs
from tagsage.sources.spec import load_schema_spec, spec_fields
from tagsage.streaming import incremental
from tagsage.streaming import jobs as streaming_jobs
from tagsage.streaming.outputs import BATCH, newest


def _split(spark, rows, schema, folder, parts, seed):
    """Write ``rows`` shuffled into ``parts`` Parquet files, one folder each,
    named so that the file stream picks them up in order."""
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    size = max(1, -(-len(rows) // parts))
    paths = []
    for i in range(0, len(rows), size):
        path = f"{folder}/part-{i // size:04d}"
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, folder, paths, upto):
    """Expose the first ``upto`` parts in ``folder`` for the stream to read."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        name = os.path.basename(p)
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(f"{folder}/{name}-{f}"):
                os.link(f"{p}/{f}", f"{folder}/{name}-{f}")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


def _lines(spark, sample, table):
    return [(r["value"],) for r in spark.read.parquet(f"{sample}/{table}.parquet").collect()]


def test_vote_tallies_over_batches_with_resume(spark, sample, scratch):
    parts = _split(spark, _lines(spark, sample, "vote_dump"), "value string", f"{scratch}/parts", 7, 1)
    src, root = f"{scratch}/in", f"{scratch}/job"
    _stage(spark, src, parts, 3)
    incremental.stream_vote_tallies(spark, src, root)
    _stage(spark, src, parts, len(parts))
    got = incremental.stream_vote_tallies(spark, src, root)
    cols = ["post_id", "up", "down", "accepted"]
    assert _rows(got, cols) == _rows(jobs.tally_votes(spark, sample), cols)
    # Running again with nothing new changes nothing.
    again = incremental.stream_vote_tallies(spark, src, root)
    assert _rows(again, cols) == _rows(got, cols)


def test_index_from_dumps_in_any_order(spark, sample, scratch):
    posts = _split(spark, _lines(spark, sample, "post_dump"), "value string", f"{scratch}/p", 5, 2)
    votes = _split(spark, _lines(spark, sample, "vote_dump"), "value string", f"{scratch}/v", 5, 3)
    psrc, vsrc, root = f"{scratch}/pin", f"{scratch}/vin", f"{scratch}/job"
    # Votes arrive before most of their posts.
    _stage(spark, vsrc, votes, 4)
    _stage(spark, psrc, posts, 1)
    incremental.stream_index_from_dumps(spark, psrc, vsrc, root)
    _stage(spark, psrc, posts, len(posts))
    _stage(spark, vsrc, votes, len(votes))
    got = incremental.stream_index_from_dumps(spark, psrc, vsrc, root)
    cols = ["tag", "user_id", "score", "rank", "user_count", "percentile"]
    assert _rows(got, cols) == _rows(jobs.tag_percentiles(spark, sample), cols)


def test_index_refresh_over_batches(spark, sample, scratch):
    votes = _split(spark, _lines(spark, sample, "vote_dump"), "value string", f"{scratch}/v", 6, 4)
    vsrc, root = f"{scratch}/vin", f"{scratch}/job"
    _stage(spark, vsrc, votes, len(votes))
    posts = jobs.Inputs(spark, sample).posts()
    got = incremental.stream_index_refresh(spark, posts, vsrc, root)
    cols = ["tag", "user_id", "score", "rank", "user_count", "percentile"]
    assert _rows(got, cols) == _rows(jobs.tag_percentiles(spark, sample), cols)


def test_profiles_and_cells_over_batches(spark, sample, scratch):
    users = _split(spark, _lines(spark, sample, "user_dump"), "value string", f"{scratch}/u", 4, 5)
    usrc = f"{scratch}/uin"
    _stage(spark, usrc, users, len(users))
    fields = spec_fields(load_schema_spec(spark.read.parquet(f"{sample}/user_spec.parquet")))
    got = incremental.stream_user_profiles(spark, usrc, fields, f"{scratch}/ujob")
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        tuple(r) for r in jobs.project_user_profiles(spark, sample).collect()
    )

    loads = spark.read.parquet(f"{sample}/cell_loads.parquet").orderBy("load_id").collect()
    # Lines of one load may be split over batches, but loads arrive in order.
    csrc = f"{scratch}/cin"
    os.makedirs(csrc)
    for n, start in enumerate(range(0, len(loads), 3)):
        chunk = [(r["load_id"], r["value"]) for r in loads[start:start + 3]]
        spark.createDataFrame(chunk, "load_id bigint, value string").coalesce(1).write.parquet(
            f"{scratch}/c/{n:04d}"
        )
        _stage(spark, csrc, [f"{scratch}/c/{n:04d}"], 1)
    cells = incremental.stream_cell_loads(spark, csrc, f"{scratch}/cjob")
    cols = ["row_key", "family", "qualifier", "value", "load_id"]
    assert _rows(cells, cols) == _rows(jobs.upsert_cells(spark, sample), cols)


def test_replayed_batch_is_not_counted_twice(spark):
    rows = [(1, 10, 0), (2, 20, 0), (2, 21, 0), (None, 5, 0), (1, 11, 1), (1, 11, 1), (None, 6, 2)]
    found = newest(spark.createDataFrame(rows, f"k bigint, v bigint, {BATCH} bigint"), ["k"]).collect()
    assert sorted((r["k"] or 0, r["v"]) for r in found) == [(0, 6), (1, 11), (2, 20), (2, 21)]


def test_malformed_lines_are_kept_with_a_reason(spark, scratch):
    lines = [('<row Id="1" PostId="7" VoteTypeId="2" />',), ('<row Id="2" PostId="7" Vote',), ("<votes>",)]
    _stage(spark, f"{scratch}/in", _split(spark, lines, "value string", f"{scratch}/parts", 1, 6), 1)
    found = incremental.stream_vote_tallies(spark, f"{scratch}/in", f"{scratch}/job")
    assert [tuple(r) for r in found.collect()] == [(7, 1, 0, 0)]
    bad = spark.read.parquet(f"{scratch}/job/tables/vote_rows").where("reason IS NOT NULL").collect()
    assert [r["line"] for r in bad] == [lines[1][0]]


def test_a_changed_profile_replaces_the_earlier_one(spark, scratch):
    fields = spec_fields(load_schema_spec(spark.createDataFrame([("Id:I:0",), ("DisplayName:S:",)], "value string")))
    src, root = f"{scratch}/in", f"{scratch}/job"
    for n, name in enumerate(["Zoe", "Ann"]):  # made-up users
        path = f"{scratch}/part-{n}"
        spark.createDataFrame([(f'<row Id="3" DisplayName="{name}" />',)], "value string").coalesce(1).write.parquet(path)
        _stage(spark, src, [path], 1)
        for file in os.listdir(src):
            if file.startswith(f"part-{n}"):
                os.utime(f"{src}/{file}", (1_700_000_000 + n, 1_700_000_000 + n))
        found = incremental.stream_user_profiles(spark, src, fields, root)
        assert [r["display_name"] for r in found.collect()] == [name]


def test_streams_without_input_give_empty_tables(spark, scratch):
    os.makedirs(f"{scratch}/in")
    assert incremental.stream_index_from_dumps(spark, f"{scratch}/in", f"{scratch}/in", f"{scratch}/a").count() == 0
    assert incremental.stream_cell_loads(spark, f"{scratch}/in", f"{scratch}/b").count() == 0


def test_batches_without_a_number_of_files_follow_the_size_of_the_input(spark, scratch):
    ranks = spark.createDataFrame([("a", 1, 5, 1, 1, 100.0)], incremental.RANK_SCHEMA)
    people = spark.createDataFrame([(1, "Ann")], "user_id bigint, display_name string")  # a made-up user
    rows = [(n, ["a"], None) for n in range(4)]
    schema = "query_id bigint, tags array<string>, requested_at timestamp"
    _stage(spark, f"{scratch}/in", _split(spark, rows, schema, f"{scratch}/parts", 4, 7), 4)
    found = incremental.stream_search_requests(spark, f"{scratch}/in", ranks, people, f"{scratch}/job", files_per_batch=None)
    assert _rows(found, ["query_id", "user_id"]) == [(n, 1) for n in range(4)]
    assert spark.read.parquet(f"{scratch}/job/tables/results").select(BATCH).distinct().count() == 1


def test_dumps_of_many_small_files_are_read_in_one_batch(spark, sample, scratch, monkeypatch):
    monkeypatch.setattr(streaming_jobs, "_root", lambda *_: f"{scratch}/job")
    for dump in ("post_dump", "vote_dump"):
        lines = _lines(spark, sample, dump)
        _stage(spark, f"{scratch}/{dump}.parquet", _split(spark, lines, "value string", f"{scratch}/{dump}", 3, 8), 3)
    found = streaming_jobs.stream_index_from_dumps(spark, scratch)
    cols = ["tag", "user_id", "percentile"]
    assert _rows(found, cols) == _rows(jobs.tag_percentiles(spark, sample), cols)
    for job in ("post_rows", "vote_rows"):
        assert "1" not in os.listdir(f"{scratch}/job/checkpoints/{job}/commits")
