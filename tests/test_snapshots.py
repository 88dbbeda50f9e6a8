"""Snapshot folders: partial output of a stopped run is never read, and
stored results are reused only for unchanged inputs."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

import tagsage
from tagsage.plans import jobs
from tagsage.plans.serving import stored_serving_table
from tagsage.sources import snapshots


def test_uncommitted_versions_are_ignored(spark, scratch):
    root = os.path.join(scratch, "table")
    first = snapshots.new_version(root)
    spark.createDataFrame([(1,)], "x int").write.parquet(first)
    snapshots.commit(spark, first, "done")
    # A later run that stopped before committing leaves a newer folder behind.
    partial = snapshots.new_version(root)
    spark.createDataFrame([(2,)], "x int").write.parquet(partial)
    assert partial > first
    assert snapshots.latest_version(spark, root) == first
    assert snapshots.read_note(spark, first) == "done"


def test_serving_snapshot_is_reused_until_the_input_changes(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001", "cell_loads.parquet")
    copy = os.path.join(scratch, "cell_loads.parquet")
    spark.read.parquet(src).coalesce(1).write.parquet(copy)
    first = stored_serving_table(spark, copy)
    assert stored_serving_table(spark, copy) == first
    # New input files give a new snapshot with the new rows.
    spark.createDataFrame(
        # A made-up cell line for this test.
        [(99, '{"Col_Key": "zz", "Col_Family": "Tags_F", "Col_Name": "Tags", "Tags": []}')],
        "load_id bigint, value string",
    ).write.mode("append").parquet(copy)
    second = stored_serving_table(spark, copy)
    assert second != first
    keys = {r["row_key"] for r in spark.read.parquet(f"{second}/cells").collect()}
    assert "zz" in keys


def test_upsert_job_reads_the_stored_snapshot(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = sorted(tuple(r) for r in jobs.upsert_cells(spark, folder).collect())
    b = sorted(tuple(r) for r in jobs.upsert_cells(spark, folder).collect())
    assert a == b and a


def test_loading_batches_in_two_steps_equals_loading_all(spark, data_root, scratch):
    from tagsage.plans.serving import load_cell_batches

    loads = spark.read.parquet(os.path.join(data_root, "odd", "cell_loads.parquet")).select("load_id", "value")
    root = os.path.join(scratch, "serving")
    load_cell_batches(spark, root, loads.where("load_id <= 4"))
    second = load_cell_batches(spark, root, loads.where("load_id > 4"))
    stepwise = sorted(tuple(r) for r in spark.read.parquet(f"{second}/cells").collect())
    at_once = load_cell_batches(spark, os.path.join(scratch, "all"), loads)
    assert stepwise == sorted(tuple(r) for r in spark.read.parquet(f"{at_once}/cells").collect())
    # The first snapshot is untouched: each load writes a new version.
    assert len(snapshots.list_dirs(spark, root)) == 2


def test_code_version_of_a_zipped_package_follows_its_code(tmp_path):
    package = os.path.dirname(tagsage.__file__)
    copy = shutil.copytree(package, tmp_path / "one" / "tagsage", ignore=shutil.ignore_patterns("__pycache__"))

    def version(name: str) -> str:
        archive = shutil.make_archive(str(tmp_path / name), "zip", tmp_path / "one")
        code = f"import sys; sys.path.insert(0, {archive!r}); from tagsage.sources import snapshots as s; print(s.__file__, s.code_version())"
        found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=tmp_path).stdout.split()
        assert found[0].startswith(archive)
        return found[1]

    before = version("before")
    assert before == snapshots.code_version()
    with open(copy / "operators" / "ranking.py", "a") as f:
        f.write("# changed\n")
    assert version("after") != before
