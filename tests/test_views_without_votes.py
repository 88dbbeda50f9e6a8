"""The answer network and the files that jobs write, against plain versions. The dumps are made up."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter, defaultdict

import pytest

from tagsage.__main__ import main
from tagsage.operators import network
from tagsage.plans import datasets, jobs
from tagsage.sources.lines import read_dump

POSTS = "post_id long, post_type string, parent_id long, owner_id long, tags string, creation_date string"


def tags_of(text: str) -> set[str]:
    return {part[1:] for part in text.split(">") if len(part) >= 2 and part[0] == "<"}


def plain_authority(posts: list[tuple]) -> dict[tuple, tuple]:
    """Links and authorities by repeated multiplication of the defining equation."""
    owned = {p[0]: p for p in posts if p[3] is not None}
    links = defaultdict(Counter)
    for _, kind, parent, owner, *_ in owned.values():
        asked = owned.get(parent)
        if kind == "2" and asked and asked[1] == "1" and asked[4] is not None and asked[3] != owner:
            for tag in tags_of(asked[4]):
                links[tag][asked[3], owner] += 1
    found = {}
    for tag, counts in links.items():
        users = {u for pair in counts for u in pair}
        sent = Counter()
        for (asker, _), n in counts.items():
            sent[asker] += n
        rank = dict.fromkeys(users, 1 / len(users))
        for _ in range(300):
            idle = sum(rank[u] for u in users if not sent[u])
            new = dict.fromkeys(users, (0.15 + 0.85 * idle) / len(users))
            for (asker, answerer), n in counts.items():
                new[answerer] += 0.85 * rank[asker] * n / sent[asker]
            rank = new
        found |= {(tag, u): (sum(n for (_, v), n in counts.items() if v == u), rank[u]) for u in users}
    return found


def check_network(spark, posts: list[tuple]) -> None:
    links = network.answer_links(spark.createDataFrame(posts, POSTS))
    found = {(r["tag"], r["user_id"]): r for r in network.network_ranks(links).collect()}
    wanted = plain_authority(posts)
    assert found.keys() == wanted.keys()
    for key, (answers, authority) in wanted.items():
        assert found[key]["answers"] == answers
        assert found[key]["authority"] == pytest.approx(authority, rel=5e-4)


def test_authority_on_loops_chains_and_separate_groups(spark):
    def thread(number, asker, answerers, tags):
        question = (number * 100, "1", None, asker, tags, None)
        return [question, *((number * 100 + n, "2", number * 100, a, "<own>", None) for n, a in enumerate(answerers, 1))]

    threads = [
        (1, 1, [2, 3, 2], "<a><b><a>"), (2, 2, [1], "<a>"), (3, 3, [4], "<a>"), (4, 5, [6], "<a>"), (5, 6, [5], "<a>"),  # a loop, a chain, a pair
        (6, 1, [1], "<a>"), (7, None, [2], "<a>"), (8, 2, [None], "<b>"), (9, 7, [8], None), (10, 7, [8], ""), (11, 1, [2], "<A>"),
    ]
    posts = [p for t in threads for p in thread(*t)] + [(5000, "2", 777, 1, None, None), (5001, "2", None, 1, None, None), (5002, "2", 101, 9, None, None)]
    check_network(spark, [*posts, *posts[:4]])


def test_authority_on_the_sample_dump(spark, data_root):
    posts = [tuple(r) for r in jobs.parse_post_rows(spark, os.path.join(data_root, "sf0.001")).collect()]
    check_network(spark, posts)


def test_only_those_who_ask_and_answer_take_part_in_the_steps(spark):
    rows = [("a", 1, 2, 1), ("a", 2, 1, 1), ("a", 3, 1, 2), ("a", 2, 4, 1), ("b", 1, 2, 5), ("b", 2, 3, 1)]
    links = spark.createDataFrame(rows, "tag string, asker long, answerer long, answers long")
    people = network.network_people(links)
    circling = network.circling_flows(network.network_flows(links, people), people).collect()
    assert {(r["tag"], r["user_id"], r["answerer"]): r["share"] for r in circling} == {("a", 1, 2): 0.85, ("a", 2, 1): 0.425}


def test_authority_of_no_posts(spark):
    assert network.network_ranks(network.answer_links(spark.createDataFrame([], POSTS))).count() == 0


def test_a_file_is_split_sampled_and_profiled(spark, scratch):
    lines = ["<posts>", "", '  <row Id="1" A="x" />', '<row Id="2" B="a=&quot;b&quot;" />', '<row Id="2" B="a=&quot;b&quot;" />', '<row Id="3', "a\rb", "</posts>"]
    os.mkdir(f"{scratch}/folder")
    for name in ("plain.xml", "folder/part"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    with gzip.open(f"{scratch}/dump.gz", "wt", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    for name in ("plain.xml", "folder", "dump.gz"):
        out = f"{scratch}/out-{name}"
        row = datasets.prepare_dump_file(spark, "posts", f"{scratch}/{name}", out, parts=3, n=4, seed=7).first()
        assert tuple(row) == ("posts", 8, 4, ["Id"], ["A", "B"])
        read = lambda kind: [r["value"] for r in spark.read.text(f"{out}/posts/{kind}/v*", lineSep="\n").collect()]
        assert Counter(read("parts")) == Counter(lines)
        assert Counter(read("sample")) <= Counter(lines)


@pytest.mark.parametrize("n", [0, 1, 700, 10**6])
def test_samples_are_exact_repeatable_and_even(spark, data_root, n):
    folder = os.path.join(data_root, "sf0.01", "vote_dump.parquet")
    lines = datasets.occurrence_lines(spark, folder)
    drawn = Counter(r["value"] for r in datasets.sample_lines(lines, n, 3).collect())
    again = Counter(r["value"] for r in datasets.sample_lines(lines.repartition(5), n, 3).collect())
    everything = Counter(r["value"] for r in read_dump(spark, os.path.join(data_root, "sf0.01"), "votes").collect())
    assert drawn == again and drawn <= everything and drawn.total() == min(n, everything.total())


def test_cells_are_loaded_and_searched_by_path(spark, scratch, capsys):
    cells = [
        {"Col_Key": "sql", "Col_Family": "Score_F", "Col_Name": "Score", "count": 2, "Users": [[100.0, 9], [50.0, 10], [10.0, 11]]},
        {"Col_Key": 9, "Col_Family": "Tags_F", "Col_Name": "Tags", "Tags": [[100.0, "sql"], [60.0, "sql"]]},
        {"Col_Key": "10", "Col_Family": "Tags_F", "Col_Name": "Tags", "Tags": [[90.0, "sql"]]},
        {"Col_Key": 10, "Col_Family": "Profile_F", "Col_Name": "Profile", "DisplayName": 'B } "q"'},
        {"Col_Key": 9, "Col_Family": "Profile_F", "Col_Name": "Profile", "DisplayName": "A"},
    ]
    os.mkdir(f"{scratch}/cells")
    with open(f"{scratch}/cells/part", "w", encoding="utf-8") as f:
        f.write("\n".join([*map(json.dumps, cells), "no cell", '{"Col_Key": 1}']) + "\n")
    assert main(["load-cells", f"{scratch}/cells", "--out", f"{scratch}/table"]) == 0
    table = capsys.readouterr().out.strip()
    assert spark.read.parquet(f"{table}/quarantine").count() == 2
    assert main(["search", "--cells", table, "sql", "sql", "other"]) == 0
    users = json.loads(capsys.readouterr().out)["users"]
    assert [(u["DisplayName"], u["match_score"]) for u in users] == [('B } "q"', 180.0), ("A", 120.0)]
    assert main(["search", "--cells", table, "nothing"]) == 0
    assert json.loads(capsys.readouterr().out) == {"users": []}
    # a later load replaces a cell
    with open(f"{scratch}/more", "w", encoding="utf-8") as f:
        f.write(json.dumps(cells[2] | {"Tags": []}) + "\n")
    assert main(["load-cells", f"{scratch}/more", "--out", f"{scratch}/table"]) == 0
    assert main(["search", "--cells", capsys.readouterr().out.strip(), "sql"]) == 0
    assert [u["match_score"] for u in json.loads(capsys.readouterr().out)["users"]] == [60.0, 0.0]


def test_an_index_in_the_serving_table_lacks_profiles_at_most(spark, data_root):
    from tagsage.operators import cellsearch
    from tagsage.plans import serving

    build = jobs.Inputs(spark, os.path.join(data_root, "sf0.001")).index()
    faults = cellsearch.audit_cells(serving.build_cells(spark, build, 1).drop("load_id"))
    assert {r["fault"] for r in faults.select("fault").distinct().collect()} <= {"no_profile"}
