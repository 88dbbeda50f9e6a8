"""End-to-end checks on a small hand-made dump whose results were worked out
by hand: the index, the searches and the dirty-input rules."""

from __future__ import annotations

import json
import os

import pytest
from conftest import write_inputs

from tagsage.operators import profiles as profile_ops
from tagsage.operators import reputation, search
from tagsage.plans import jobs
from tagsage.plans.index import build_expertise_index
from tagsage.sources.lines import table_path

# The dump lines below (users, posts, votes) are made up for this test.
USERS = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    '  <row Id="-1" DisplayName="Community" Reputation="1" />',
    '  <row Id="1" DisplayName="Zoë" Reputation="101" Views="7" UpVotes="3" DownVotes="1" '
    'CreationDate="2010-01-02T03:04:05.678" LastAccessDate="2015-01-02T03:04:05.678" '
    'AboutMe="&lt;p&gt;a=&quot;b&quot; &amp; c&lt;/p&gt;&#xA;" ProfileImageUrl="http://example.com/1.png" '
    'WebsiteUrl="http://example.com" Location="Oslo" Age="30" AccountId="501" />',
    '  <row Id="2" DisplayName=" padded " Reputation="5" Location="" />',
    '  <row Id="9" DisplayName="Nine" Reputation="9" Location="Lima" />',
    '  <row Id="10" DisplayName="Sloane" Reputation="10" />',
    '  <row Id="12" DisplayName="Twelve" Reputation="1" />',
    '  <row DisplayName="dropped: Id is not first" Id="13" />',
    "</users>",
]

POSTS = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="100" PostTypeId="1" OwnerUserId="1" Tags="&lt;python&gt;&lt;c#&gt;" />',
    '  <row Id="101" PostTypeId="1" Tags="&lt;python&gt;" />',
    '  <row Id="102" PostTypeId="1" OwnerUserId="2" />',
    '  <row Id="103" PostTypeId="1" OwnerUserId="2" Tags="&lt;sql&gt;&lt;sql&gt;" />',
    '  <row Id="104" PostTypeId="1" OwnerUserId="9" Tags="&lt;go&gt;" />',
    '  <row Id="105" PostTypeId="1" OwnerUserId="10" Tags="&lt;rust&gt;" />',
    '  <row Id="106" PostTypeId="1" OwnerUserId="1" Tags="&lt;perl&gt;" />',
    '  <row Id="200" PostTypeId="2" ParentId="100" OwnerUserId="2" />',
    '  <row Id="201" PostTypeId="2" ParentId="100" OwnerUserId="9" Tags="&lt;java&gt;" />',
    '  <row Id="202" PostTypeId="2" ParentId="101" OwnerUserId="10" />',
    '  <row Id="203" PostTypeId="2" ParentId="102" OwnerUserId="9" />',
    '  <row Id="204" PostTypeId="2" ParentId="999" OwnerUserId="9" />',
    '  <row Id="205" PostTypeId="2" ParentId="100" />',
    '  <row Id="206" PostTypeId="2" ParentId="100" OwnerUserId="12" />',
    '  <row Id="207" PostTypeId="2" ParentId="103" OwnerUserId="11" />',
    '  <row Id="208" PostTypeId="2" OwnerUserId="9" />',
    '  <row Id="300" PostTypeId="4" OwnerUserId="1" Tags="&lt;python&gt;" />',
    "</posts>",
]

VOTES = ['<?xml version="1.0" encoding="utf-8"?>', "<votes>"] + [
    f'  <row Id="{i}" PostId="{p}" VoteTypeId="{t}" />'
    for i, (p, t) in enumerate(
        [(100, 2), (100, 2), (100, 3), (101, 2), (102, 2), (103, 2), (104, 2), (105, 2), (106, 3),
         (200, 2), (200, 1), (201, 2), (202, 2), (203, 2), (204, 2), (205, 2)],
        start=1,
    )
] + [
    '  <row Id="17" PostId="206" VoteTypeId="5" UserId="1" />',
    '  <row Id="18" PostId="207" VoteTypeId="3" />',
    '  <row Id="19" PostId="207" VoteTypeId="6" />',
    '  <row Id="20" PostId="208" VoteTypeId="2" />',
    '  <row Id="21" PostId="300" VoteTypeId="2" />',
    '  <row Id="22" PostId="999" VoteTypeId="2" />',
    "</votes>",
]

EXPECTED_RANKS = [
    ("c#", 9, 10, 1, 3, 100.0), ("c#", 2, 8, 2, 3, 200 / 3), ("c#", 1, 8, 3, 3, 100 / 3),
    ("go", 9, 5, 1, 1, 100.0), ("perl", 1, -2, 1, 1, 100.0),
    ("python", 10, 10, 1, 4, 100.0), ("python", 9, 10, 2, 4, 75.0), ("python", 2, 8, 3, 4, 50.0),
    ("python", 1, 8, 4, 4, 25.0), ("rust", 10, 5, 1, 1, 100.0),
    ("sql", 2, 10, 1, 2, 100.0), ("sql", 11, -4, 2, 2, 50.0),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    requests = [(1, ["python", "c#"]), (2, ["go", "rust"]), (3, ["go", "go"]), (4, ["sql"]),
                (5, ["Python"]), (6, ["java"]), (7, []), (8, None), (9, ["sql", "c#"])]
    return write_inputs(spark, folder, USERS, POSTS, VOTES, requests, vocabulary=["python", "c#", "Go "])


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_index_matches_hand_worked_ranks(spark, golden):
    ranks = jobs.tag_percentiles(spark, golden)
    got = _rows(ranks, "tag", "user_id", "score", "rank", "user_count", "percentile")
    assert [g[:5] for g in got] == [e[:5] for e in sorted(EXPECTED_RANKS)]
    for g, e in zip(got, sorted(EXPECTED_RANKS)):
        assert g[5] == pytest.approx(e[5], abs=1e-12)


def test_accept_bonus_moves_user_two_up(spark, golden):
    ranks = jobs.build_expertise_index_accept_bonus(spark, golden)
    top = {r["tag"]: r["user_id"] for r in ranks.where("rank = 1").collect()}
    assert top["python"] == 2 and top["c#"] == 2
    score = {(r["tag"], r["user_id"]): r["score"] for r in ranks.collect()}
    assert score[("python", 2)] == 25


def test_post_scores(spark, golden):
    scored = jobs.post_reputation(spark, golden)
    got = dict(_rows(scored, "post_id", "score"))
    assert got == {100: 8, 103: 5, 104: 5, 105: 5, 106: -2, 200: 8, 201: 10, 202: 10, 207: -2}


def test_inherited_answers(spark, golden):
    got = [r[0] for r in _rows(jobs.inherit_question_tags(spark, golden), "post_id")]
    assert got == [200, 201, 202, 205, 206, 207]


def _search(spark, folder, tags, k=5, top_n=100):
    i = jobs.Inputs(spark, folder)
    build = i.index()
    out = search.search_one(spark, tags, build.read_ranks(spark), build.read_profiles(spark), k, top_n)
    same = search.search(search.single_request(spark, tags), build.read_ranks(spark),
                         build.read_profiles(spark), k, top_n)
    rows = [(r["user_id"], r["match_score"]) for r in out.orderBy("position").collect()]
    assert rows == [(r["user_id"], r["match_score"]) for r in same.orderBy("position").collect()]
    return rows


@pytest.mark.parametrize(
    "tags,top_n,k,expected",
    [
        (["python", "c#"], 100, 5, [(9, 175.0), (2, 116.6667), (10, 100.0), (1, 58.3333)]),
        (["python", "c#"], 2, 5, [(9, 175.0), (2, 116.6667), (10, 100.0)]),
        (["python", "c#"], 100, 2, [(9, 175.0), (2, 116.6667)]),
        (["go", "rust"], 100, 5, [(9, 100.0), (10, 100.0)]),
        (["go", "go"], 100, 5, [(9, 200.0)]),
        (["sql"], 100, 5, [(2, 100.0)]),
        (["sql", "c#"], 100, 3, [(2, 166.6667), (9, 100.0)]),
        (["Python"], 100, 5, []),
        (["java"], 100, 5, []),
    ],
)
def test_searches(spark, golden, tags, top_n, k, expected):
    assert _search(spark, golden, tags, k, top_n) == expected


def test_batch_equals_single_searches(spark, golden):
    batch = jobs.search_experts_batch(spark, golden)
    by_query = {}
    for r in batch.orderBy("query_id", "position").collect():
        by_query.setdefault(r["query_id"], []).append((r["user_id"], r["match_score"]))
    requests = {r["query_id"]: r["tags"] for r in jobs.Inputs(spark, golden).requests().collect()}
    for qid, tags in requests.items():
        assert by_query.get(qid, []) == _search(spark, golden, tags or [])


def test_winner_without_profile_leaves_a_gap(spark, golden):
    batch = jobs.search_experts_batch(spark, golden)
    got = [(r["position"], r["user_id"]) for r in batch.where("query_id = 9").orderBy("position").collect()]
    # User 11 takes position 3 but has no profile; nobody moves up.
    assert got == [(1, 2), (2, 9), (4, 1)]


def test_unanswered_reasons(spark, golden):
    got = dict(_rows(jobs.unanswered_requests(spark, golden), "query_id", "reason"))
    assert got == {5: "no_match", 6: "no_match", 7: "empty", 8: "empty"}


def test_response_json(spark, golden):
    got = {r["query_id"]: json.loads(r["json"]) for r in jobs.search_response_json(spark, golden).collect()}
    assert got[7] == {"users": []}
    users = got[1]["users"]
    assert [u["Id"] for u in users] == [9, 2, 10, 1]
    assert users[0]["match_score"] == 175.0
    assert users[1]["DisplayName"] == " padded "


def test_profiles_defaults_and_decoding(spark, golden):
    prof = {r["user_id"]: r for r in jobs.project_user_profiles(spark, golden).collect()}
    assert sorted(prof) == [-1, 1, 2, 9, 10, 12]
    assert prof[2]["display_name"] == " padded " and prof[2]["age"] == 0 and prof[2]["about_me"] == ""
    assert prof[2]["location"] == ""
    assert prof[1]["about_me"] == '<p>a="b" & c</p>\n'


def test_counts(spark, golden):
    lines = dict(_rows(jobs.count_dump_lines(spark, golden), "dump", "line_count"))
    assert lines == {"users": len(USERS), "posts": len(POSTS), "votes": len(VOTES)}
    assert jobs.parse_post_rows(spark, golden).count() == 17
    assert jobs.parse_vote_rows(spark, golden).count() == 22
    assert jobs.parse_user_rows(spark, golden).count() == 6


def test_shares_floor_toward_minus_infinity(spark, golden):
    shares = {(r["tag"], r["user_id"]): r["share"] for r in jobs.tag_score_shares(spark, golden).collect()}
    assert shares[("sql", 2)] == 16666
    assert shares[("sql", 11)] == -6667
    tags = {r["tag"] for r in jobs.positive_total_tags(spark, golden).collect()}
    assert tags == {"c#", "go", "python", "rust", "sql"}


def test_profile_filter(spark, golden):
    got = _rows(jobs.filter_profiles_any_contains(spark, golden, {"display_name": "slo", "location": "slo"}), "user_id")
    assert got == [(1,), (10,)]
    empty = profile_ops.filter_any_contains(jobs.Inputs(spark, golden).profiles(), {})
    assert empty.count() == 0


def test_dropped_answers(spark, golden):
    got = _rows(jobs.dropped_answers(spark, golden), "post_id", "parent_id", "reason")
    assert got == [(203, 102, "untagged"), (204, 999, "missing")]


def test_vocabulary_coverage_is_exact(spark, golden):
    got = dict((r["tag"], (r["user_count"], r["leaders"])) for r in jobs.tag_vocabulary_coverage(spark, golden).collect())
    assert got == {"python": (4, 4), "c#": (3, 3), "Go ": (0, 0)}


def test_build_writes_exports_that_read_back(spark, golden, scratch):
    build = build_expertise_index(
        spark, scratch, table_path(golden, "user_spec"), table_path(golden, "user_dump"),
        table_path(golden, "post_dump"), table_path(golden, "vote_dump"), line_format="parquet",
    )
    boards = {json.loads(v)["Col_Key"]: json.loads(v) for (v,) in spark.read.text(build.leaderboards_json).collect()}
    assert boards["python"]["count"] == 4
    assert boards["python"]["Users"][0] == [100.0, 10]
    assert boards["c#"]["Col_Family"] == "Score_F"
    tags = {json.loads(v)["Col_Key"]: json.loads(v) for (v,) in spark.read.text(build.user_tags_json).collect()}
    assert tags[9]["Tags"] == [[100.0, "go"], [100.0, "c#"], [75.0, "python"]]
    prof = {json.loads(v)["Col_Key"]: json.loads(v) for (v,) in spark.read.text(build.profiles_json).collect()}
    assert prof[1]["Id"] == 1 and prof[1]["Age"] == 30 and prof[2]["DisplayName"] == " padded "


def test_split_tags_examples(spark):
    from tagsage.functions.columns import split_tags

    cases = ["<a><c#>", "<a><a>", "<>", "", "<a> <b>", "<a><b"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(split_tags("t")).collect()]
    assert got == [["a", "c#"], ["a", "a"], [], [], ["a"], ["a", "b"]]


def test_vote_indicators_modes(spark):
    votes = spark.createDataFrame([(1, 7, "1"), (2, 7, "2"), (3, 7, "3")], "vote_id bigint, post_id bigint, vote_type string")
    down = sorted(tuple(r) for r in reputation.vote_indicators(votes, "as_downvote").collect())
    bonus = sorted(tuple(r) for r in reputation.vote_indicators(votes, "as_bonus").collect())
    assert down == [(7, 0, 1, 0), (7, 0, 1, 0), (7, 1, 0, 0)]
    assert bonus == [(7, 0, 0, 1), (7, 0, 1, 0), (7, 1, 0, 0)]


def test_sample_is_exact_repeatable_and_without_replacement(spark, data_root):
    from tagsage.plans import datasets

    path = f"{data_root}/sf0.001/vote_dump.parquet"
    lines = datasets.occurrence_lines(spark, path)
    all_lines = sorted(r[0] for r in lines.collect())
    first = sorted(r[0] for r in datasets.sample_lines(lines, 50, seed=7).collect())
    again = sorted(r[0] for r in datasets.sample_lines(lines.repartition(5), 50, seed=7).collect())
    other = sorted(r[0] for r in datasets.sample_lines(lines, 50, seed=8).collect())
    assert len(first) == 50 and first == again and first != other
    from collections import Counter

    assert not Counter(first) - Counter(all_lines)
    assert sorted(r[0] for r in datasets.sample_lines(lines, 10**6).collect()) == all_lines


def test_added_reports(spark, golden):
    summary = _rows(jobs.quarantine_summary(spark, golden), "dump", "line_count")
    assert summary == []
    leaders = _rows(jobs.vocabulary_tag_leaders(spark, golden), "tag", "position", "user_id")
    assert leaders == [("c#", 1, 9), ("c#", 2, 2), ("c#", 3, 1),
                       ("python", 1, 10), ("python", 2, 9), ("python", 3, 2), ("python", 4, 1)]
    changes = {(r["tag"], r["user_id"]): r["rank_change"] for r in jobs.accept_mode_rank_changes(spark, golden).collect()}
    # With the bonus, user 2 overtakes 10 and 9 in python and 9 in c#.
    assert changes[("python", 2)] == 2 and changes[("c#", 2)] == 1 and changes[("python", 10)] == -1


def test_build_from_text_gzip_and_parts_agrees(spark, golden, tmp_path):
    import gzip

    def write_text(lines, path, parts=1, compress=False):
        os.makedirs(path, exist_ok=True)
        for i in range(parts):
            chunk = lines[i::parts]
            name = f"{path}/part-{i}.xml" + (".gz" if compress else "")
            data = ("\n".join(chunk) + "\n").encode("utf-8")
            with open(name, "wb") as f:
                f.write(gzip.compress(data) if compress else data)
        return path

    from conftest import USER_SPEC

    base = str(tmp_path)
    spec = write_text(USER_SPEC, f"{base}/spec")
    want = _rows(jobs.tag_percentiles(spark, golden), "tag", "user_id", "score", "rank", "percentile")
    for label, parts, compress in [("plain", 1, False), ("gzip", 1, True), ("parts", 3, False)]:
        users = write_text(USERS, f"{base}/{label}/users", parts, compress)
        posts = write_text(POSTS, f"{base}/{label}/posts", parts, compress)
        votes = write_text(VOTES, f"{base}/{label}/votes", parts, compress)
        build = build_expertise_index(spark, f"{base}/{label}/out", spec, users, posts, votes, line_format="text")
        got = _rows(build.read_ranks(spark), "tag", "user_id", "score", "rank", "percentile")
        assert got == want, label


def test_empty_dumps_build_an_empty_index(spark, tmp_path):
    folder = write_inputs(
        spark, str(tmp_path / "empty"),
        users=['<?xml version="1.0" encoding="utf-8"?>', "<users>", "</users>"],
        posts=["<posts>", '  <row Id="1" PostTypeId="1" OwnerUserId="1" Tags="&lt;a&gt;" />', "</posts>"],
        votes=["<votes>", "</votes>"],
        requests=[(1, ["a"]), (2, None)],
        vocabulary=["a"],
    )
    assert jobs.tag_percentiles(spark, folder).count() == 0
    assert jobs.search_experts_batch(spark, folder).count() == 0
    assert jobs.tag_leaderboards(spark, folder).count() == 0
    assert _rows(jobs.unanswered_requests(spark, folder), "query_id", "reason") == [(1, "no_match"), (2, "empty")]
    assert jobs.search_experts(spark, folder).count() == 0


def test_recent_votes_move_ranks(spark, tmp_path):
    # made-up rows: user 1 leads until user 2's question gets two votes in the last days
    posts = [f'<row Id="{u}" PostTypeId="1" OwnerUserId="{u}" Tags="&lt;go&gt;" />' for u in (1, 2, 3)]
    dates = [(1, ' CreationDate="2020-01-01T00:00:00.000"'), (2, ' CreationDate="2020-05-30T10:00:00.000"'),
             (2, ' CreationDate="2020-06-01T00:00:00.000"'), (3, ' CreationDate="2020-06-01T00:00:00.000"'), (1, "")]
    votes = [f'<row Id="{i}" PostId="{p}" VoteTypeId="2"{d} />' for i, (p, d) in enumerate(dates)]
    votes += ['<row Id="9" PostId="2" VoteTypeId="2" CreationDate="2020-05-31T00:00:00.000" />']
    for name, lines in (("user_dump", USERS), ("post_dump", posts), ("vote_dump", votes), ("user_spec", ["Id:I:0", "DisplayName:S:"])):
        spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(f"{tmp_path}/{name}.parquet")
    found = _rows(jobs.recent_rank_changes(spark, str(tmp_path)), "user_id", "rank_before", "rank_after", "rank_change")
    assert sorted(found, key=lambda r: r[0]) == [(1, 1, 2, -1), (2, None, 1, None), (3, None, 3, None)]
