"""Each corpus operator against a plain version of its definition, on small
tables with null, empty, repeated and very long texts. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagsage.llm import (
    components, licences, mixing, neardup, neighbours, packing, pagetext, passages, quality, quality_signals, toxicity, wordpieces,
)

WORD = r"[^\x20\x09-\x0D]+"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeilmnorstuéß") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Near copies, exact copies, shared passages and odd texts."""
    rng = random.Random(3)
    base, passage = prose(rng, 300), prose(rng, 60)
    near = [" ".join(w if rng.random() > 0.004 else "changed" for w in base.split()) for _ in range(12)]
    mixed = [f"{prose(rng, 40)} {passage} {prose(rng, 30)}" for _ in range(8)]
    odd = [None, "", " \n\t", "one", "one", "Two words", "x" * 700, "ab " * 900, "#$% | é ß", prose(rng, 6000)]
    return [base, base, *near, *mixed, *odd, *(prose(rng, 120) for _ in range(10))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids from 0, one repeated row and a column that clashes with results."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3).checkpoint()


def test_near_duplicates_equal_an_exact_join(docs, texts):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = {r["doc_id"]: r for r in neardup.near_duplicates(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == label
    assert all(r["kept"] == (r["component_id"] == i) and r["n_shingles"] == len(sets[i]) for i, r in found.items())


def test_near_duplicates_of_large_nodes_and_null_ids(spark):
    rng = random.Random(5)
    base = prose(rng, 200).split()
    rows = [(i, " ".join(w if rng.random() > 0.002 else f"w{i}" for w in base)) for i in range(150)]
    table = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string")
    found = neardup.near_duplicates(table, neardup.NearDupSettings(node_size=16)).collect()
    assert len(found) == 151 and sum(r["kept"] for r in found if r["doc_id"] is not None) <= 3
    assert [r["kept"] for r in found if r["doc_id"] is None] == [True]


def test_near_duplicates_within_a_large_template_group(spark):
    rng = random.Random(8)
    template, rows = prose(rng, 364), []
    for i in range(0, 800, 2):
        shared = prose(rng, 12)  # any two texts are 83 % alike, those of a pair 88 %
        rows += [(i + j, f"{template} {shared} {prose(rng, 24)}") for j in (0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = neardup.near_duplicates(table, neardup.NearDupSettings(node_size=4, block_size=100)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(800)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    found = {r["id"]: r["component"] for r in components.connect(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_repeated_passages_equal_a_full_scan(docs, texts):
    raw = [(t or "").encode() for t in texts]
    count = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    found = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    for i, b in enumerate(raw):
        gone = {p for s in range(len(b) - 199) if count[b[s : s + 200]] > 1 for p in range(s, s + 200)}
        assert found[i]["kept"] == bytes(c for p, c in enumerate(b) if p not in gone)
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == len(gone) and found[i]["n_bytes"] == len(b)


def test_mix_meets_every_target(docs, texts):
    mixed = mixing.mix_sources(docs, levels=2, block_words=50)
    rows = mixed.collect()
    assert len(rows) == len(texts)
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(WORD, r["text"] or ""))
        words = sum(d["words"] for d in r["draws"])
        assert words <= 3 * r["size"]
        taken[r["source"]] += words
        target[r["source"]] = r["target"]
    assert all(taken[s] == round(t) for s, t in target.items())
    assert math.isclose(sum(target.values()), sum(r["size"] for r in rows))
    text = mixing.mixed_documents(mixed, ["text", "source"]).select("source", mixing.count_words(F.col("text")).alias("n"))
    assert {r[0]: r[1] for r in text.groupBy("source").sum("n").collect()} == dict(taken)


def test_hypergeometric_draws_follow_the_law(spark):
    n, k, d, runs = 30, 12, 10, 8000
    total, marked, drawn = (F.lit(x).cast("long") for x in (n, k, d))
    draw = mixing.hypergeometric(total, marked, drawn, mixing.uniform(F.lit(1), F.col("id")))
    found = {r[0]: r[1] for r in spark.range(runs).select(draw.alias("x")).groupBy("x").count().collect()}
    for x in range(d + 1):
        expected = runs * math.comb(k, x) * math.comb(n - k, d - x) / math.comb(n, d)
        assert abs(found.get(x, 0) - expected) < 5 * math.sqrt(expected + 1)


def test_text_measurements_equal_plain_counts(docs, texts):
    found = {r["doc_id"]: r for r in quality_signals.measure_texts(docs).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        often = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        covered = {p for j in range(len(words) - 7) if often[tuple(words[j : j + 8])] > 1 for p in range(j, j + 8)}
        r = found[i]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(covered) and r["n_distinct_words"] == len(set(words))


def test_votes_find_the_bad_texts(spark):
    rng = random.Random(2)
    rows = [(i, i % 10 == 0, [-1 if rng.random() < (0.6 if i % 10 == 0 else 0.01) else 1 for _ in range(6)]) for i in range(3000)]
    table = spark.createDataFrame(rows, "id int, bad boolean, votes array<int>")
    judged = table.withColumn("good", quality.good_probability(F.col("votes"), quality.fit_votes(table)) >= 0.5)
    assert judged.filter("good = bad").count() < 60
    assert quality.fit_votes(table.limit(0)).catches == ()


def test_licence_phrases_and_spans(spark):
    mit = licences.TEMPLATES[0][1]
    cut = " ".join(w for i, w in enumerate(mit.split()) if i % 25 != 24)
    rows = [(0, "Under the MIT License, under the mit-license."), (1, f"intro words {cut} the end"), (2, None), (3, "license mit the under"),
            (4, "Licensed under CC BY-NC 4.0."), (5, "apache license, version 2")]
    found = {r["doc_id"]: r for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p["label"], p["start"]) for p in found[0]["phrases"]] == [("mit", 0), ("mit", 4)]
    assert {s["label"] for s in found[1]["spans"]} == {"mit"} and found[1]["spans"][0]["start"] == 2
    assert found[2]["n_words"] == 0 and not found[2]["phrases"] and not found[3]["phrases"] and not found[3]["spans"]
    assert found[4]["phrases"][0]["label"] == "cc-by-nc" and found[5]["phrases"][0]["label"] == "apache-2"


def test_each_notice_gets_its_own_label(spark):
    def gnu(name, version, what="program"):
        return (f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} License as published by "
                f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")

    def commons(name):
        return f"This work is licensed under a Creative Commons {name} License."

    notices = {
        gnu("General Public", 2): "gpl-2", gnu("General Public", 3): "gpl-3", gnu("Lesser General Public", "2.1", "library"): "lgpl-2.1",
        gnu("Lesser General Public", 3, "library"): "lgpl-3", gnu("Affero General Public", 3): "agpl-3", gnu("General Public", 9): None,
        commons("Attribution 4.0 International"): "cc-by", commons("Attribution-ShareAlike 4.0 International"): "cc-by-sa",
        commons("Attribution-NonCommercial 4.0 International"): "cc-by-nc", commons("Attribution-NonCommercial-ShareAlike 3.0 Unported"): "cc-by-nc-sa",
        "Released under the MIT License.": "mit", "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.": "cc0",
    }
    rows = [(i, f"Some words first. {text} And some more.") for i, text in enumerate(notices)] + [(99, " / ".join(t for t in notices if notices[t]))]
    found = {r["doc_id"]: [s["label"] for s in r["spans"]] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[99] == [label for label in notices.values() if label]
    assert [found[i] for i in range(len(notices))] == [[label] if label else [] for label in notices.values()]


def test_many_short_matches_take_linear_time():
    automaton = licences.LicenceAutomaton(licences.TEMPLATES, licences.PHRASES, 4)
    words = automaton.number(licences.words_of("permission is hereby granted free work " * 100_000)).tolist()
    started = time.process_time()
    assert licences.chain_matches(automaton.read(words, 0)[1], automaton, 12, 0.6) == []
    assert time.process_time() - started < 20


def test_packing_gives_back_the_tokens(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*texts, "a|b <|endoftext|>x<|startoftext|> <|EndOfText|> <|endoftext"]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(len(texts) - 1, texts[-1])], "doc_id long, text string"))
    rows = packing.pack_documents(docs, path, 256).withColumn("tokens", packing.token_ids(F.col("ids"))).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [t for r in mine for t in r["tokens"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 256 and r["offset"] == 0 for r in mine)


def test_word_pieces_equal_greedy_splitting(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    entries = set(wordpieces.read_vocabulary(path))

    def pieces(word: bytes) -> int:
        count = 0
        while word:
            size = next(n for n in range(min(len(word), 128), 0, -1) if n == 1 or word[:n] in entries)
            word, count = word[size:], count + 1
        return count

    found = {r["doc_id"]: r["n_pieces"] for r in wordpieces.count_pieces(docs, path).collect()}
    for i, text in enumerate(texts):
        assert found[i] == sum(pieces(b" " + w.encode()) for w in re.findall(WORD, text or ""))


def test_toxicity_on_held_out_texts(spark):
    rng, insults = random.Random(4), ["grumblefink", "snorkwad", "blatherskite"]
    rows = []
    for i in range(600):
        words = prose(rng, 30).split()
        if i % 3 == 0:
            words[rng.randrange(30)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").checkpoint()
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model).join(table, "doc_id").filter("doc_id >= 400")
    assert scored.filter("(score >= 0.3) <> (toxic = 1)").count() <= 4
    spelled = [(0, "you s.n.o.r.k.w.a.d there"), (1, "s n o r k w a d"), (2, "a snorkwads"), (3, None), (4, "")]
    found = {r[0]: r[1] for r in toxicity.score_toxicity(spark.createDataFrame(spelled, "doc_id long, text string"), model).collect()}
    assert min(found[0], found[1], found[2]) >= 0.3 > max(found[3], found[4])


@pytest.mark.parametrize(("insults", "texts_each", "clean"), [(60, 12, 3600), (25, 48, 800)])
def test_toxicity_of_many_rare_insults_and_of_mostly_toxic_labels(spark, insults, texts_each, clean):
    """The insults are made-up words, each in few of the toxic texts."""
    rng = random.Random(9)
    bad = ["".join(rng.choice("fghjkpqvwxyz") + rng.choice("aeiou") for _ in range(5)) for _ in range(insults)]
    rows = [(i, f"{prose(rng, 10)} {bad[i % insults]} {prose(rng, 10)}", 1) for i in range(insults * texts_each)]
    rows += [(len(rows) + i, prose(rng, 21), 0) for i in range(clean)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").checkpoint()
    learned = table.filter(f"doc_id % {insults * 2} < {insults} or toxic = 0 and doc_id % 2 = 0")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), learned.select("doc_id", "toxic"))
    others = toxicity.score_toxicity(table, model).join(table, "doc_id").join(learned.select("doc_id"), "doc_id", "left_anti")
    wrong = others.filter("(score >= 0.3) <> (toxic = 1)")
    assert wrong.count() <= 0.03 * others.count()


def test_page_text_leaves_furniture_out(spark):
    def page(i):
        return (f'<html><head><title>t</title></head><body><header>Site</header><nav><a href="/">Home</a></nav><div class="box">Join us today</div>'
                f'<div class="story"><h1>Title {i}</h1><p>First &amp; <b>bold</b>\n  text {i}<p>Second {i}<script>var a="</p>";</script></div>'
                f'<div class="comments">Nice</div><form>Name</form><footer>&copy; x</footer></body></html>')

    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(12)]
    rows += [(90, None, None), (91, "x", ""), (92, "https://b.example/", "<p>a < b &amp; c<!-- no --><p class='x>y'>d<br>e <i"), (93, "https://a.example/q", "<article><p>only</p><aside>no</aside></article>")]
    found = {r["page_id"]: r["text"] for r in pagetext.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i}\nFirst & bold text {i}\nSecond {i}" for i in range(12))
    assert (found[90], found[91], found[92], found[93]) == ("", "", "a < b & c\nd\ne", "only")


@pytest.mark.parametrize(("page", "text"), [
    ('<article class="post no-sidebar"><div class="entry-header"><h1>Title</h1></div><section id="related-work"><h2 id="search">Search</h2>'
     '<p>Trees</p></section><figure><table><tr><td>1</td></tr></table><figcaption>Sizes</figcaption></figure></article>', "Title\nSearch\nTrees\n1\nSizes"),
    ('<div class="content-sidebar-wrap"><div class="sidebar">Links</div><article><p>Story</p></article></div>', "Story"),
    ('<div class="content-sidebar-wrap"><p>A story that goes on for a while</p><div class="sidebar">Links</div></div><p>End</p>', "A story that goes on for a while\nEnd"),
    ('<div class="entry-header"><h1>Title</h1><p>Menu</p></div><p>A story that goes on</p>', "Title\nA story that goes on"),
])
def test_names_never_take_the_article_off(page, text):
    assert pagetext.main_text(pagetext.Page(page).blocks, set()) == text


@pytest.mark.parametrize(("page", "text"), [
    ('<article><p>Story</p><div class="ad">Buy</div><div class="newsletter-signup">Join</div><p>End</p><div id="comments"><article class="comment">Nice'
     '</article></div><form>Name</form></article>', "Story\nEnd"),
    ('<main><article><p>Story</p></article><section class="comments"><p>A comment much longer than the story itself</p></section></main>', "Story"),
    ('<h1>Title</h1><p>Story</p><div id="comment-list"><article>A comment much longer than the story</article></div>', "Title\nStory"),
    ('<form action="/"><h1>Title</h1><p>Story</p><div class="adUnit">Buy</div></form>', "Title\nStory"),
    ("<p don't>It's a < b</p><a title='x>y'>z</a", "It's a < b\nz"),
])
def test_named_furniture_goes_wherever_it_stands(page, text):
    assert pagetext.main_text(pagetext.Page(page).blocks, set()) == text


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div><p>x", "<b x='", "</script ", "<li>y", "<p class=\"ad\">z", "<!-"])
def test_reading_time_grows_with_the_length_of_a_page(piece):
    started = time.process_time()
    pagetext.Page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 20


def test_few_pages_of_a_site_show_its_furniture_too(spark):
    rows = [(n * 100 + i, f"https://{n}.example/{i}", f"<div>Join us</div><section><p>Story {n} {i}</p></section>") for n in (3, 9, 10) for i in range(n)]
    found = pagetext.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {r[0]: f"Story {r[0] // 100} {r[0] % 100}" for r in rows}


def test_neighbours_reach_nine_in_ten(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 16))
    vectors[100:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0]), (5200, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 50 = 0"), cell_size=100).collect()
    units, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for q in range(0, 1500, 50):
        scores = (units @ units[q]).round(12)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - units[q] @ units[r["vec_id"]]) < 1e-9 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert len(found) == 150 and hits >= 0.9 * 150


@pytest.mark.parametrize("run", [
    neardup.near_duplicates, passages.remove_repeats, mixing.mix_sources, licences.find_licences,
    lambda d: quality.judge_texts(quality_signals.measure_texts(d)),
    lambda d: neighbours.nearest(d.selectExpr("doc_id vec_id", "array(1.0D) embedding"), d.selectExpr("doc_id vec_id", "array(1.0D) embedding")),
    lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, d.selectExpr("doc_id", "1 toxic"))),
])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0)).count() == 0
