"""Remove passages that occur more than once anywhere in a corpus.

A string of ``length`` bytes is repeated if it also starts somewhere else, in
the same text or another. Sorting all suffixes of a corpus finds these strings
as neighbours with a long common prefix, but it moves many times the corpus.
As in the difference-cover construction of suffix arrays, only a sample of the
suffixes is sorted and named, names settle most of the rest, and the open
remainder goes one level deeper. The sample is taken by content instead of by
position: every string of ``length`` bytes picks its smallest hashed gram, so
equal strings pick the same place and meet.

1. Starts that pick one gram form a block. Its ``core`` is the part that all
   its strings share, its ``context`` everything that they cover.
2. Blocks of equal context hold equal strings: all of them are repeated. A core
   that occurs in one context only rules its strings out.
3. What is left, blocks around the ends of passages, is cut into smaller blocks
   and named again, down to single strings.

Hashes of 64 bits stand for strings in the sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsage.llm.storage import store
from tagsage.llm.textbatch import PAD, Texts, hash_spans, mix, pieces

GRAM = 16


def pick_grams(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all strings of ``length`` bytes within one text, and the
    place of the gram that each picks."""
    size = len(texts.data) - PAD
    grams = size - GRAM + 1
    if size < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    loads = np.ndarray((size + 1,), "<u8", texts.data, 0, (1,))
    rank = mix(loads[:grams] ^ mix(loads[8 : grams + 8]))
    # the smallest rank in each run of grams, the leftmost if there are several
    lowest = (rank & np.uint64(0xFFFFFFFF << 32)) | np.arange(grams, dtype=np.uint64)
    width, step = length - GRAM + 1, 1
    while step * 2 <= width:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    lowest = np.minimum(lowest[: grams - width + 1], lowest[width - step : grams - step + 1])
    ends = np.repeat(texts.bounds[1:], np.diff(texts.bounds))[: len(lowest)]
    starts = np.flatnonzero(np.arange(len(lowest)) + length <= ends)
    return starts, (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut_blocks(texts: Texts, starts: np.ndarray, gram: np.ndarray, length: int, spread: int) -> tuple[np.ndarray, ...]:
    """Blocks of neighbouring starts whose gram is the same and whose distance to
    it falls in one band of ``spread`` bytes: text, first start, starts, core, context."""
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    band = (gram - starts) // spread
    new = (gram[1:] != gram[:-1]) | (band[1:] != band[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(np.concatenate([[True], new]))
    last = starts[np.append(first[1:], len(starts)) - 1]
    start, gram, band = starts[first], gram[first], band[first]
    nearest = gram - band * spread
    core = hash_spans(texts.data, nearest, nearest - spread + 1 + length)
    context = hash_spans(texts.data, start, last + length) if spread > 1 else core
    text = np.searchsorted(texts.bounds, start, "right") - 1
    return text, start - texts.bounds[text], last - start + 1, core.view(np.int64), context.view(np.int64)


def within_runs(texts: Texts, heads: pa.Array, counts: pa.Array) -> np.ndarray:
    """Which bytes of the texts are starts in the given runs, one list of runs per text."""
    text = np.repeat(np.arange(len(texts)), heads.value_lengths().to_numpy())
    head = texts.bounds[text] + heads.flatten().to_numpy()
    change = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(change, head, 1)
    np.add.at(change, head + counts.flatten().to_numpy(), -1)
    return np.cumsum(change) > 0


def sample_blocks(docs: DataFrame, length: int, spread: int, runs: DataFrame | None) -> DataFrame:
    """The blocks of all strings, or only of those that start in ``runs``."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                starts, gram = pick_grams(texts, length)
                if batch.num_columns > 2:
                    inside = within_runs(texts, *(batch.column(i).slice(texts.first, len(texts)) for i in (2, 3)))[starts]
                    starts, gram = starts[inside], gram[inside]
                text, start, count, core, context = cut_blocks(texts, starts, gram, length, spread)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core), pa.array(context), batch.column(0).take(pa.array(text + texts.first)), pa.array(start), pa.array(count)],
                    names=["core", "context", "id", "start", "starts"],
                )

    if runs is not None:
        docs = docs.join(runs_by_text(runs), F.col("id") == F.col("of")).select("id", "text", "start", "starts")
    return docs.mapInArrow(sample, "core long, context long, id long, start long, starts long")


def runs_by_text(runs: DataFrame) -> DataFrame:
    pairs = F.collect_list(F.struct("start", "starts"))
    return runs.groupBy(F.col("id").alias("of")).agg(pairs.alias("runs")).select("of", "runs.start", "runs.starts")


def repeated_starts(docs: DataFrame, length: int, spreads: tuple[int, ...]) -> DataFrame:
    """Runs of starts of repeated strings: (``id``, ``start``, ``starts``).

    Each of ``spreads`` looks at what the one before it left open; the last is 1,
    where core and context are the string itself.
    """
    found, runs = [], None
    for spread in spreads:
        blocks = sample_blocks(docs, length, spread, runs)
        often = blocks.groupBy("core").count().filter("count > 1").select(F.col("core").alias("of"))
        met = blocks.join(often, F.col("core") == F.col("of")).drop("of")
        if spread == 1:
            found.append(met.select("id", "start", "starts"))
            break
        met = store(met)
        named = met.groupBy("core", "context").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start")).alias("first"))
        variants = named.groupBy("core").agg(F.count("*").alias("variants")).withColumnRenamed("core", "of")
        named = named.join(variants, F.col("core") == F.col("of")).filter("copies > 1 or variants > 1")
        named = named.select(F.col("core").alias("c"), F.col("context").alias("x"), "copies", "variants", "first")
        # of equal contexts, one is enough to compare with others
        is_first = (F.col("first.id") == F.col("id")) & (F.col("first.start") == F.col("start"))
        judged = store(met.join(named, (F.col("core") == F.col("c")) & (F.col("context") == F.col("x"))).select(
            "id", "start", "starts", (F.col("copies") > 1).alias("repeated"), ((F.col("variants") > 1) & is_first).alias("open")
        ))
        found.append(judged.filter("repeated").select("id", "start", "starts"))
        runs = judged.filter("open")
    return reduce(DataFrame.union, found)


def remove_repeats(
    docs: DataFrame, length: int = 200, spreads: tuple[int, ...] = (62, 8, 1), id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, the removed ``spans``
    (``start`` and ``end`` in bytes, apart from each other) and ``kept``, the
    bytes that remain.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    elsewhere; strings are judged in the texts as given, so no copy is spared.
    A null text is empty. Rows with one id should be copies of one row; they
    count as two texts. A row with a null id stays whole and is not compared.
    Ids are integers.
    """
    everything = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = everything.filter("id is not null")
    runs = repeated_starts(rows, length, spreads)
    found = runs_by_text(runs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for texts in pieces(batch.column(1)):
                raw, sizes, spans, kept = texts.data.tobytes(), np.diff(texts.bounds), [], []
                for i, a in enumerate(texts.bounds[:-1].tolist()):
                    start, starts = (batch.column(c)[texts.first + i] for c in (2, 3))
                    cuts = merge_runs(np.array(start.as_py()), np.array(starts.as_py()) + length - 1) if start.is_valid else []
                    places = [0, *(x for cut in cuts for x in cut), int(sizes[i])]
                    kept.append(b"".join(raw[a + p : a + q] for p, q in zip(places[::2], places[1::2])))
                    spans.append([{"start": p, "end": q} for p, q in cuts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sizes), pa.array(spans, kind), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"],
                )

    # the texts are dealt out by id once, for this join and for the comparison of strings
    joined = rows.join(found, F.col("id") == F.col("of"), "left").select("id", "text", "start", "starts")
    nothing = F.lit(None).cast("array<long>")
    unnamed = everything.filter("id is null").select("id", "text", nothing.alias("start"), nothing.alias("starts"))
    return joined.union(unnamed).mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )


def merge_runs(starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """The union of byte runs, as spans that don't touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
    heads = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return list(zip(starts[heads].tolist(), ends[np.append(heads[1:], len(ends)) - 1].tolist()))
