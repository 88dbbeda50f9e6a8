"""Removing departed users from the serving table, against a plain version."""

from __future__ import annotations

import json
import os

import pytest

from tagsage.operators import serving
from tagsage.plans import jobs

SCHEMA = "row_key string, family string, qualifier string, value string, load_id bigint"


def plain(rows, known):
    out = {}
    for key, family, qualifier, value, load in rows:
        kind = (family, qualifier)
        if kind in (("Profile_F", "Profile"), ("Tags_F", "Tags")) and key not in known:
            continue
        cell = json.loads(value)
        if kind == ("Score_F", "Score") and isinstance(cell.get("Users"), list):
            cell["Users"] = [u for u in cell["Users"] if str(u[1]) in known]
        out[key, family, qualifier] = (cell, load)
    return out


def parsed(table):
    return {(r["row_key"], r["family"], r["qualifier"]): (json.loads(r["value"]), r["load_id"]) for r in table.collect()}


def test_cells_of_departed_users_go(spark):
    """The users and cells are made up."""
    rows = [
        ("7", "Profile_F", "Profile", '{"Id": 7}', 1), ("8", "Profile_F", "Profile", '{"Id": 8}', 1), ("8", "Tags_F", "Tags", '{"Tags": []}', 2),
        ("c++", "Score_F", "Score", '{"count": 3, "Users": [[0.9, 8], [0.5, "7"], [0.25, 7]], "note": "é \\"Users\\": []"}', 1),
        ("gone", "Score_F", "Score", '{"count": 1, "Users": [[1.0, 8]]}', 1), ("none", "Score_F", "Score", '{"count":0}', 1),
        ("same", "Score_F", "Score", '{"Users":[[1.0,7]],  "count":1}', 1), ("8", "Other_F", "Profile", '{"Id": 8}', 1),
    ]
    profiles = spark.createDataFrame([(7,)], "user_id bigint")
    found = serving.remove_departed_users(spark.createDataFrame(rows, SCHEMA), profiles)
    assert parsed(found) == plain(rows, {"7"})
    assert {r["row_key"]: r["value"] for r in found.collect()}["same"] == rows[6][3]
    again = serving.remove_departed_users(found, profiles)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_departed_users_of_the_sample_folders(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = [tuple(r[c] for c in serving.CELL_COLUMNS) for r in jobs.upsert_cells(spark, folder).collect()]
    known = {str(r["user_id"]) for r in jobs.project_user_profiles(spark, folder).collect()}
    assert parsed(jobs.remove_departed_users(spark, folder)) == plain(rows, known)
