"""Property checks of the column functions against plain Python, a skewed
ranking against brute force, and checks of the physical plans."""

from __future__ import annotations

import contextlib
import io
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tagsage.functions.columns import floor_div, round4, split_tags
from tagsage.operators import ranking, search
from tagsage.plans import jobs


def _python_split(text):
    return [p[1:] for p in text.split(">") if len(p) >= 2 and p[0] == "<"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="<>ab +#", max_size=12), min_size=1, max_size=200))
def test_split_tags_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(split_tags("t")).collect()]
    assert got == [_python_split(t) for t in texts]


halfway = st.builds(lambda k, e: k / 2**e, st.integers(-10**7, 10**7), st.integers(1, 12))
totals = st.one_of(st.floats(-1e6, 1e6, allow_nan=False), halfway)


@settings(max_examples=5, deadline=None)
@given(st.lists(totals, min_size=1, max_size=300))
def test_round4_matches_python_formatting(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(round4("x")).collect()]
    assert got == [float("%.4f" % v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=300))
def test_floor_div_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r[0] for r in df.select(floor_div("a", "b")).collect()]
    assert got == [a // b for a, b in pairs]


def test_ranking_of_a_hot_tag_with_ties(spark):
    rnd = random.Random(11)
    rows = [("hot", u, rnd.randint(-3, 5)) for u in range(6000)]
    rows += [(f"t{i}", u, rnd.randint(0, 2)) for i in range(40) for u in rnd.sample(range(6000), 30)]
    scores = spark.createDataFrame(rows, "tag string, user_id bigint, score bigint")
    got = {(r["tag"], r["user_id"]): (r["rank"], r["user_count"], r["percentile"])
           for r in ranking.tag_percentiles(scores, partitions=7).collect()}
    by_tag = {}
    for tag, user, score in rows:
        by_tag.setdefault(tag, []).append((score, user))
    want = {}
    for tag, users in by_tag.items():
        users.sort(reverse=True)
        n = len(users)
        for i, (_, user) in enumerate(users, start=1):
            want[(tag, user)] = (i, n, (n - i + 1) * 100.0 / n)
    assert got == want


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_stay_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (jobs.tag_user_scores, jobs.search_experts_batch, jobs.parse_user_rows, jobs.upsert_cells):
        plan = _plan(job(spark, folder))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_one_parse_per_scan(spark, data_root):
    plan = _plan(jobs.parse_user_rows(spark, f"{data_root}/sf0.001"))
    scans = re.findall(r"^\(\d+\) Scan parquet", plan, re.M)
    assert len(scans) == 1 and plan.count("from_xml(") == 1


def test_ranking_has_no_window_over_a_whole_tag(spark, data_root):
    scores = jobs.tag_user_scores(spark, f"{data_root}/sf0.001")
    plan = _plan(ranking.tag_percentiles(scores))
    assert "Window" not in plan
    assert "Exchange" not in plan.split("== Physical Plan ==")[1].split("\n\n")[0].split("BroadcastExchange")[0]


def test_reading_lines_prunes_columns(spark, data_root):
    plan = _plan(jobs.count_dump_lines(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<value:string>" in plan or "ReadSchema: struct<>" in plan
    assert "PushedFilters" in _plan(jobs.parse_user_rows(spark, f"{data_root}/sf0.001"))


def test_single_search_prunes_ranks_by_tag(spark, data_root):
    from tagsage.operators import search

    build = jobs.Inputs(spark, f"{data_root}/sf0.001").index()
    plan = _plan(search.search_one(spark, ["pax", "kazel"], build.read_ranks(spark), build.read_profiles(spark)))
    assert "In(tag, [kazel,pax])" in plan


def test_ranks_for_requests_prunes_or_falls_back(spark):
    from tagsage.operators import search

    ranks = spark.createDataFrame(
        [("a", 1, 5, 1, 1, 100.0), ("b", 2, 5, 1, 1, 100.0), ("c", 3, 5, 1, 1, 100.0)],
        "tag string, user_id bigint, score bigint, rank bigint, user_count bigint, percentile double",
    )
    requests = spark.createDataFrame([(1, ["a", None]), (2, ["b", "a"]), (3, None)], "query_id bigint, tags array<string>")
    assert sorted(r["tag"] for r in search.ranks_for_requests(requests, ranks).collect()) == ["a", "b"]
    assert search.ranks_for_requests(requests, ranks, max_tags=1).count() == 3
    empty = spark.createDataFrame([(1, [])], "query_id bigint, tags array<string>")
    assert search.ranks_for_requests(empty, ranks).count() == 0


def test_user_tag_index_inverts_the_ranking(spark, data_root):
    folder = f"{data_root}/odd"
    ranks = {(r["tag"], r["user_id"]): r["percentile"] for r in jobs.tag_percentiles(spark, folder).collect()}
    inverted = {}
    for r in jobs.user_tag_index(spark, folder).collect():
        pairs = [(t["percentile"], t["tag"]) for t in r["tags"]]
        assert pairs == sorted(pairs, reverse=True)
        for pct, tag in pairs:
            inverted[(tag, r["user_id"])] = pct
    assert inverted == ranks


def test_applying_cell_batches_twice_changes_nothing(spark, data_root):
    from tagsage.operators import serving
    from tagsage.sources.cells import parse_cell_lines

    loads = spark.read.parquet(f"{data_root}/odd/cell_loads.parquet").select("load_id", "value")
    cells = parse_cell_lines(loads)
    once = serving.upsert_cells(cells)
    twice = serving.upsert_cells(cells, once)
    shuffled = serving.upsert_cells(cells.repartition(7), None)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in shuffled.collect())


def test_ranks_do_not_depend_on_partitioning(spark, data_root):
    scores = jobs.tag_user_scores(spark, f"{data_root}/odd")
    results = [
        sorted(tuple(r) for r in ranking.tag_percentiles(scores.repartition(p), partitions=p).collect())
        for p in (1, 3, 11)
    ]
    assert results[0] == results[1] == results[2]


def test_spread_only_where_it_pays(spark, data_root):
    from tagsage.sources.xmlrows import spread

    parallelism = spark.sparkContext.defaultParallelism
    small = spark.read.parquet(f"{data_root}/sf0.001/post_dump.parquet").select("value").coalesce(1)
    assert spread(small).rdd.getNumPartitions() == parallelism
    wide = small.repartition(parallelism)
    assert spread(wide).rdd.getNumPartitions() == parallelism
    # A little under-split input is not shuffled.
    half = small.repartition(max(1, parallelism // 2))
    if parallelism // 2 * 4 > parallelism:
        assert spread(half).rdd.getNumPartitions() == parallelism // 2


def test_ranking_without_broadcast_gives_the_same_ranks(spark, data_root, monkeypatch):
    scores = jobs.tag_user_scores(spark, f"{data_root}/odd")
    broadcast = sorted(tuple(r) for r in ranking.tag_percentiles(scores).collect())
    monkeypatch.setattr(ranking, "MAX_BROADCAST_OFFSETS", 0)
    shuffled = ranking.tag_percentiles(scores)
    assert "BroadcastExchange" not in _plan(shuffled)
    assert sorted(tuple(r) for r in shuffled.collect()) == broadcast


def test_many_requests_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(search, "REQUESTS_PER_TASK", 10)
    requests = spark.createDataFrame([(i, ["a", None, "b"]) for i in range(95)], "query_id long, tags array<string>").coalesce(1)
    positions = search.request_positions(requests)
    assert positions.rdd.getNumPartitions() == 10
    assert sorted(map(tuple, positions.where("tag is not null").collect())) == [(i, p, t) for i in range(95) for p, t in ((1, "a"), (3, "b"))]
    assert search.request_positions(requests.limit(0)).count() == 0
