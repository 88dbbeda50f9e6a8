"""Approximate reports against exact answers computed by brute force."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from tagsage.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _scores_by_tag(spark, folder):
    by_tag = defaultdict(list)
    for r in jobs.tag_user_scores(spark, folder).collect():
        by_tag[r["tag"]].append(r["score"])
    return by_tag


def test_quantiles_within_allowed_positions(spark, folder):
    by_tag = _scores_by_tag(spark, folder)
    got = {r["tag"]: r for r in jobs.approx_tag_score_quantiles(spark, folder).collect()}
    assert sorted(got) == sorted(by_tag)
    for tag, scores in by_tag.items():
        scores.sort()
        n = len(scores)
        assert got[tag]["user_count"] == n
        slack = math.floor(0.01 * n)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            value = got[tag][col]
            positions = [i + 1 for i, s in enumerate(scores) if s == value]
            assert positions, (tag, col)
            assert min(abs(p - target) for p in positions) <= slack, (tag, col, value, target)


def test_distinct_users_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for r in jobs.explode_tags(spark, folder).collect():
        exact[r["tag"]].add(r["user_id"])
    got = {r["tag"]: r["approx_users"] for r in jobs.approx_users_per_tag(spark, folder).collect()}
    assert sorted(got) == sorted(exact)
    for tag, users in exact.items():
        assert abs(got[tag] - len(users)) <= 0.05 * len(users)


def test_tag_post_counts_within_one_percent(spark, folder):
    exact = defaultdict(int)
    for r in jobs.explode_tags(spark, folder).collect():
        exact[r["tag"]] += 1
    got = {r["tag"]: r["approx_rows"] for r in jobs.approx_tag_post_counts(spark, folder).collect()}
    assert sorted(got) == sorted(exact)
    for tag, n in exact.items():
        assert abs(got[tag] - n) <= 0.01 * n
