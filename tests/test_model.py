"""Brute-force checks: the Spark jobs against the plain-Python model on the
sample folder and on the dirty copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest
from model import parse, profiles, ranks, read_lines, row_lines, scored_posts, search, tag_scores, tallies

from tagsage.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(folder):
    users, bad_u = parse(read_lines(f"{folder}/user_dump.parquet"))
    posts, bad_p = parse(read_lines(f"{folder}/post_dump.parquet"))
    votes, bad_v = parse(read_lines(f"{folder}/vote_dump.parquet"))
    spec = read_lines(f"{folder}/user_spec.parquet")
    scored = scored_posts(posts, votes)
    r = ranks(tag_scores(scored))
    return {
        "users": users, "posts": posts, "votes": votes, "bad": bad_u + bad_p + bad_v,
        "scored": scored, "ranks": r, "profiles": profiles(users, spec),
    }


def test_quarantine(spark, folder, model):
    got = sorted(r["line"] for r in jobs.quarantine_malformed_rows(spark, folder).collect())
    assert got == sorted(model["bad"])


def test_row_lines(spark, folder):
    got = sorted(r["line"] for r in jobs.filter_row_lines(spark, folder).collect())
    want = []
    for name in ("user_dump", "post_dump", "vote_dump"):
        want += row_lines(read_lines(f"{folder}/{name}.parquet"))
    assert got == sorted(want)


def test_tallies(spark, folder, model):
    got = {r["post_id"]: (r["up"], r["down"], r["accepted"]) for r in jobs.tally_votes(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in tallies(model["votes"]).items()}


def test_post_scores(spark, folder, model):
    got = sorted(tuple(r) for r in jobs.post_reputation(spark, folder).collect())
    assert got == sorted(model["scored"])


def test_ranks(spark, folder, model):
    got = {(r["tag"], r["user_id"]): (r["score"], r["rank"], r["user_count"], r["percentile"])
           for r in jobs.tag_percentiles(spark, folder).collect()}
    assert got == model["ranks"]


def test_profiles(spark, folder, model):
    got = {r["user_id"]: r for r in jobs.project_user_profiles(spark, folder).collect()}
    assert sorted(got) == sorted(model["profiles"])
    for uid, rec in model["profiles"].items():
        assert got[uid]["display_name"] == rec["DisplayName"]
        assert got[uid]["about_me"] == rec["AboutMe"]
        assert got[uid]["age"] == rec["Age"]


def test_batch_search(spark, folder, model):
    got = {}
    for r in jobs.search_experts_batch(spark, folder).collect():
        got.setdefault(r["query_id"], []).append((r["position"], r["user_id"], r["match_score"]))
    requests = jobs.Inputs(spark, folder).requests().collect()
    for req in requests:
        want = search(req["tags"], model["ranks"], model["profiles"])
        assert sorted(got.get(req["query_id"], [])) == want, req["query_id"]


def test_attribute_maps(spark, folder, model):
    got = sorted((r["post_id"], sorted(r["attributes"].items())) for r in jobs.post_attribute_maps(spark, folder).collect())
    want = sorted((int(p["Id"]), sorted(p.items())) for p in model["posts"])
    assert got == want


def test_attribute_profile(spark, folder):
    import re
    import xml.etree.ElementTree as ET

    from model import read_lines as lines_of

    want = {}
    for dump, table in [("users", "user_dump"), ("posts", "post_dump"), ("votes", "vote_dump")]:
        rows = []
        for v in lines_of(f"{folder}/{table}.parquet"):
            s = re.sub(r"^[ \t\r\n\x0b\x0c]+", "", v)
            if "<row Id=" not in s:
                continue
            try:
                e = ET.fromstring(s)
            except ET.ParseError:
                continue
            if e.tag == "row":
                rows.append(set(e.attrib))
        names = set().union(*rows) if rows else set()
        for a in names:
            n = sum(a in r for r in rows)
            want[(dump, a)] = (n, n == len(rows))
    got = {(r["dump"], r["attribute"]): (r["row_count"], r["required"])
           for r in jobs.profile_dump_attributes(spark, folder).collect()}
    assert got == want


def test_json_exports(spark, folder, model):
    import json

    boards = {r["row_key"]: json.loads(r["value"]) for r in jobs.export_tag_leaderboards_json(spark, folder).collect()}
    by_tag = {}
    for (tag, user), (score, rank, n, pct) in model["ranks"].items():
        by_tag.setdefault(tag, []).append((rank, pct, user, n))
    assert sorted(boards) == sorted(by_tag)
    for tag, rows in by_tag.items():
        rows.sort()
        doc = boards[tag]
        assert doc["Col_Key"] == tag and doc["Col_Family"] == "Score_F" and doc["Col_Name"] == "Score"
        assert doc["count"] == rows[0][3]
        assert doc["Users"] == [[pct, user] for _, pct, user, _ in rows[:100]]
    tags = {int(r["row_key"]): json.loads(r["value"]) for r in jobs.export_user_tags_json(spark, folder).collect()}
    by_user = {}
    for (tag, user), (_, _, _, pct) in model["ranks"].items():
        by_user.setdefault(user, []).append([pct, tag])
    assert sorted(tags) == sorted(by_user)
    for user, pairs in by_user.items():
        assert tags[user]["Tags"] == sorted(pairs, reverse=True)
        assert tags[user]["Col_Key"] == user
    profs = {int(r["row_key"]): json.loads(r["value"]) for r in jobs.export_profiles_json(spark, folder).collect()}
    assert {k: {f: v for f, v in d.items() if not f.startswith("Col_")} for k, d in profs.items()} == model["profiles"]


def test_publish_loads_build_over_earlier_cells(spark, folder):
    import json

    published = {(r["row_key"], r["family"], r["qualifier"]): (r["value"], r["load_id"])
                 for r in jobs.publish_index_to_serving(spark, folder).collect()}
    earlier = {(r["row_key"], r["family"], r["qualifier"]): (r["value"], r["load_id"])
               for r in jobs.upsert_cells(spark, folder).collect()}
    top = max(v[1] for v in earlier.values())
    exported = {}
    for job, family in [(jobs.export_profiles_json, "Profile_F"), (jobs.export_tag_leaderboards_json, "Score_F"),
                        (jobs.export_user_tags_json, "Tags_F")]:
        for r in job(spark, folder).collect():
            doc = json.loads(r["value"])
            exported[(r["row_key"], family, doc["Col_Name"])] = json.loads(r["value"])
    assert set(published) == set(earlier) | set(exported)
    for address, (value, load_id) in published.items():
        if address in exported:
            assert load_id == top + 1 and json.loads(value) == exported[address]
        else:
            assert (value, load_id) == earlier[address]


def test_replace_keyed_table_holds_one_batch(spark, folder):
    import duckdb

    got = sorted(tuple(r) for r in jobs.replace_keyed_table(spark, folder).collect())
    want = duckdb.sql(f"""
        SELECT json_extract_string(value, '$.Col_Key') AS row_key, json_extract_string(value, '$.Col_Family') AS family,
               json_extract_string(value, '$.Col_Name') AS qualifier, max(value) AS value
        FROM read_parquet('{folder}/cell_loads.parquet')
        WHERE load_id = 1 AND json_valid(value) AND json_type(value) = 'OBJECT'
          AND json_extract_string(value, '$.Col_Key') IS NOT NULL
          AND json_extract_string(value, '$.Col_Family') IS NOT NULL
          AND json_extract_string(value, '$.Col_Name') IS NOT NULL
        GROUP BY 1, 2, 3""").fetchall()
    assert got == sorted(want)
