"""Each stage of the corpus pipeline on made-up documents, with further columns
whose names the stages use themselves, null and repeated rows, and an empty table."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, of int, rest string, size int, target int, "
    "source_size int, draws int, draw int, spans int, doc int, kept int, score int"
)


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeilmnorstué") for _ in range(rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(8)
    base, passage = prose(rng, 200), prose(rng, 60)
    near = base.split()
    near[7] = "other"
    texts = {n: prose(rng, 90) for n in range(40)}
    return texts | {
        40: base, 41: " ".join(near), 42: base, 43: f"{prose(rng, 30)} {passage} � {prose(rng, 30)}", 44: f"{prose(rng, 40)} {passage}",
        45: None, 46: "", 47: " \n",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "xx", None if n % 9 == 0 else f"s{n % 2}", len(t or ""), *([n] + ["r"] + [n] * 9)) for n, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).checkpoint()


def extras(row) -> tuple:
    return tuple(row)[5:]


def test_near_duplicates_keep_one_of_a_group(spark, docs, texts):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter([*texts.keys() - {41, 42}, 3])


def test_repeated_passages_go_and_all_else_stays(spark, docs, texts):
    some = docs.filter("doc_id not in (3, 40, 41, 42)")
    left = corpus_pipeline.cut_repeated_passages(spark, some, "")
    assert left.columns == docs.columns
    found = {r["doc_id"]: r for r in left.collect()}
    assert found.keys() == texts.keys() - {3, 40, 41, 42}
    for n, row in found.items():
        assert extras(row) == (n, "r", *[n] * 9)
        if n in (43, 44):
            assert len(row["text"]) < len(texts[n]) - 190 and row["n_chars"] == len(row["text"])
        else:
            assert row["text"] == texts[n]
    assert "�" in found[43]["text"]


def test_the_mix_takes_whole_or_cut_documents(spark, docs, texts):
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows and max(Counter(r["doc_id"] for r in rows if r["doc_id"] != 3).values()) <= 4
    for row in rows:
        assert (texts[row["doc_id"]] or "").lstrip().startswith((row["text"] or "").strip()) and extras(row)[0] == row["doc_id"]


def test_packing_covers_every_token(spark, docs):
    packed = corpus_pipeline.pack(spark, docs, "")
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
    assert len(whole) == 48 and all(r["n"] == r["tokens"] * (2 if r["doc_id"] == 3 else 1) for r in whole)


def test_all_stages_in_a_row(spark, data_root, scratch):
    sample = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, sample)
    ids = {r["doc_id"] for r in spark.read.parquet(f"{sample}/documents.parquet").select("doc_id").collect()}
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= ids
    assert packed.count() > 0
    os.mkdir(f"{scratch}/empty")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{sample}/{table}.parquet").limit(0).write.parquet(f"{scratch}/empty/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
