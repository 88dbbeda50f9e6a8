"""Inputs that stretch the formats: odd cell lines, names that differ in case,
line ends inside lines, and streams whose first batch holds nothing. All made up."""

from __future__ import annotations

from tagsage.operators import parsing
from tagsage.plans import datasets
from tagsage.sources.cells import classify_cell_lines
from tagsage.sources.spec import load_schema_spec


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_cell_lines_are_one_json_object_each(spark):
    def cell(key):
        return f'{{"Col_Key": {key}, "Col_Family": "F", "Col_Name": "N"}}'

    good = {cell("42"): "42", cell("4.20") + "\r": "4.20", cell("1e3") + "\t": "1e3", cell('"42"'): "42", " " + cell('"a b"'): "a b"}
    bad = [cell("1") + ' {"b":1}', cell("1") + " junk}", cell("1") + "," + cell("2"), "{'Col_Key': 1, 'Col_Family': 'F', 'Col_Name': 'N'}", "text", "[1]", '{"Col_Key": 1}', ""]
    table = spark.createDataFrame([(1, v) for v in [*good, *bad]], "load_id long, value string")
    found = {r["value"]: r for r in classify_cell_lines(table).collect()}
    assert {v: found[v]["row_key"] for v in good} == good and all(found[v]["reason"] is None for v in good)
    assert all(found[v]["reason"] for v in bad)


def test_attribute_names_keep_their_case(spark):
    table = lines(spark, '<row Id="1" Tags="&lt;a&gt;" tags="y" N="007"/>', '<row Id="2" tags="y"/>', '<row Id="3" a`b="1" c=/>', '<row Id="4"> </row>')
    maps = {r["post_id"]: r["attributes"] for r in parsing.post_attribute_maps(table).collect()}
    assert maps == {1: {"Id": "1", "Tags": "<a>", "tags": "y", "N": "007"}, 2: {"Id": "2", "tags": "y"}}
    assert {r["post_id"]: r["tags"] for r in parsing.post_rows(table).collect()}[2] is None


def test_spec_pieces(spark):
    found = [tuple(r) for r in load_schema_spec(lines(spark, "W:S:http://x", "Name:S", "Age:I:0")).collect()]
    assert found == [("W", "S", "http"), ("Name", "S", ""), ("Age", "I", "0")]


def test_parts_keep_carriage_returns(spark, scratch):
    values = ["a\rb", "c\r", "d"]
    folder, count = datasets.repartition_dump(spark, lines(spark, *values), scratch, 2)
    assert count == 3 and sorted(r[0] for r in spark.read.text(folder, lineSep="\n").collect()) == values


def test_samples_of_files_with_equal_names(spark, scratch):
    for part in "ab":
        lines(spark, part).coalesce(1).write.parquet(f"{scratch}/p={part}")
    occurrences = datasets.occurrence_lines(spark, scratch)
    assert [datasets.sample_lines(occurrences, n).count() for n in (1, 2, 5)] == [1, 2, 2]



def test_a_compressed_dump_is_dealt_in_two_steps(spark, scratch, monkeypatch):
    """The only task that reads a gzip file deals its lines to few tasks, so it needn't hold them."""
    monkeypatch.setattr(datasets, "DIRECT_PARTS", 3)
    spark.createDataFrame([(f"line {i % 40}",) for i in range(50)], "value string").coalesce(1).write.text(f"{scratch}/dump", compression="gzip")
    spark.sparkContext.setJobGroup("dealing", "dealing")
    folder, count = datasets.repartition_dump(spark, spark.read.text(f"{scratch}/dump"), f"{scratch}/parts", 7)
    spark.sparkContext.setJobGroup("other", "other")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("dealing") for s in tracker.getJobInfo(job).stageIds}
    sizes = {info.numTasks for info in map(tracker.getStageInfo, stages) if info}
    assert {1, 3, 7} <= sizes
    assert count == 50
    assert sorted(r["value"] for r in spark.read.text(folder).collect()) == sorted(f"line {i % 40}" for i in range(50))
