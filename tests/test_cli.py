"""The command line lists every job and runs one."""

from __future__ import annotations

import os

from tagsage.__main__ import main
from tagsage.plans.expected_sql import all_queries


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {*all_queries(), "sample_dump_lines", "stream_vote_tallies"} <= names


def test_run_writes_a_job_result(spark, data_root, scratch):
    out = os.path.join(scratch, "coverage")
    assert main(["run", "tag_vocabulary_coverage", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 89
