"""Lexical search, tight packing and hard negatives against plain versions of
their definitions, with null, empty, repeated and very long rows. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagsage.llm import lexical, negatives, patternpacking

TOKENIZER = "byte_bpe_50k.json"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(lexical.TERM, (text or "").translate(ASCII_LOWER))


def plain_ranking(items: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    rows = []
    for item, words in wanted.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                for w in words if c[w]
            ), doc is None, doc))
        rows += [(item, n, doc, -score) for n, (score, _, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aBcdé9") for _ in range(rng.randint(1, 3)))
    prose = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(90)]
    return [*prose, *prose[:5] * 3, None, "", " \n", "-- !!", "É é E e", " ".join(word() for _ in range(30000)), "ab" * 5000]


@pytest.mark.parametrize("tile", [(256, 512, 4096), (2, 7, 5)])
def test_ranking_equals_plain_scores(spark, texts, tile, monkeypatch):
    for name, size in zip(("TILE_ITEMS", "TILE_DOCS", "TILE_TERMS"), tile):
        monkeypatch.setattr(lexical, name, size)
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[0])]
    items = [(1, texts[0]), (1, texts[1]), (2, texts[2]), (3, None), (4, "absent"), (5, texts[-2]), (None, "aB")]
    found = lexical.rank_documents(
        spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, score int"),
        spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, rank int, term string").repartition(3), k=9,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(plain_ranking(items, docs, 9))


def test_ranking_in_several_passes_and_with_text_ids(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical, "PASS_TERMS", 20)
    docs, items = [(f"d{n}", t) for n, t in enumerate(texts)], [(f"i{n}", t) for n, t in enumerate(texts[:6])]
    found = lexical.rank_documents(spark.createDataFrame(items, "item_id string, text string"), spark.createDataFrame(docs, "doc_id string, text string"), k=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(items, docs, 4))


def test_ranking_of_empty_tables(spark, texts):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert lexical.rank_documents(items, docs.limit(0)).count() == 0
    assert lexical.rank_documents(items.limit(0), docs).count() == 0


def test_packing_is_a_round_trip_with_little_waste(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    odd = ["it's <|endoftext|>  here\n\n ", "é́ \U0001f600‍ ²½ ٣", " " * 3000 + "a", None]
    docs = [*enumerate([*texts, *odd]), (1, texts[1]), (None, "no id")]
    rows = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, length int, task int").repartition(4)
    found = patternpacking.pack_documents(rows, path, sequence_length=256, end_id=2).collect()
    library = Tokenizer.from_file(path)
    wanted = []
    for doc, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 256 + 1
        cuts = [0, *range(first, len(ids) + 1, 256)]
        wanted += [(doc, n, a, b - a, np.array(ids[a:b], "<u4").tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert Counter(wanted) == Counter((r["doc_id"], r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * -(-sum(r["length"] for r in found) // 256) + 1


def test_packing_of_an_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    assert patternpacking.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


@pytest.mark.parametrize("shape", ["even", "short", "long", "one"])
def test_plans_use_up_the_histogram(shape):
    rng = np.random.default_rng(2)
    lengths = {
        "even": rng.integers(1, 129, 5000), "short": rng.integers(1, 4, 5000), "long": rng.integers(100, 129, 900), "one": np.array([128, 1]),
    }[shape]
    histogram = np.bincount(lengths, minlength=129)
    plan, used = patternpacking.plan_sequences(histogram), np.zeros(129, np.int64)
    for pattern, count in plan:
        assert sum(pattern) <= 128 and count > 0
        np.add.at(used, list(pattern), count)
    assert (used == histogram).all()
    packed = sum(count for _, count in plan)
    assert packed <= max(1.002 * sum(c for _, c in patternpacking.pack_best_fit(histogram, 128)), 2)


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in (r for r in rows if r[0] % 5 == 0):
        ranked = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
        for high, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(-s, i) for s, i, other in ranked if other != label and 50 * -high <= 100 * -s <= 95 * -high]
            found += [(anchor, positive, n, i, -high, s) for n, (s, i) in enumerate(fits[:3], 1)]
    return found


@pytest.mark.parametrize("spread", [0.05, 0.6, 3.0])
def test_negatives_equal_a_full_search(spark, spread, monkeypatch):
    monkeypatch.setattr(negatives, "BUCKET", 40)
    monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", 900)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] * rng.uniform(0.2, 2) + spread * rng.normal(size=8)).tolist() for i in range(260)]
    rows = [(i, i % 3, v) for i, v in enumerate(vectors)] + [(260 + i, i % 4, vectors[7]) for i in range(60)]  # many copies
    rows += [(330, 1, [0.0] * 8), (335, 1, []), (340, 2, vectors[3][:5]), (345, 0, [1e-9] * 8)]
    odd = [(350, None, vectors[0]), (355, 1, None), (360, 1, [None] * 8), (365, 1, [float("nan")] * 8), (370, 1, [float("inf")] * 8), (5, 2, vectors[9])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, id int, row string")
    whole = negatives.whole_vectors(table.repartition(3))
    wanted = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    wanted[5] = min(wanted[5], (5, 2, [math.floor(256 * x) for x in vectors[9]]))
    assert sorted(map(tuple, whole.collect())) == sorted(wanted)
    found = negatives.mine_negatives(whole, whole.filter("id % 5 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(wanted))


def test_negatives_of_large_numbers_and_empty_tables(spark):
    rows = [(0, 0, [1 << 28, 1]), (1, 0, [1 << 28, 3]), (2, 1, [(1 << 28) * 8 // 10, 7]), (3, 1, [(1 << 28) * 8 // 10, 5])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    assert sorted(map(tuple, negatives.mine_negatives(table, table.filter("id = 0")).collect())) == plain_negatives(rows)
    assert negatives.mine_negatives(table.limit(0), table.limit(0)).count() == 0
    assert negatives.mine_negatives(table, table.filter(F.lit(False))).count() == 0


def test_negatives_of_many_blocks_in_many_tasks(spark, monkeypatch):
    """Blocks stay together although they are spread over tasks that Spark doesn't merge."""
    monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", 300)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = [(i, i % 3, v) for i, v in enumerate(np.random.default_rng(6).integers(-99, 99, (200, 5)).tolist())]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        found = sorted(map(tuple, negatives.mine_negatives(table, table.filter("id % 5 = 0")).collect()))
    finally:
        spark.conf.set(merged, before)
    assert found == sorted(plain_negatives(rows))
