"""Rank documents for search items by their shared terms, with integer scores.

A term is a run of ASCII letters and digits and of any characters beyond ASCII;
only A-Z are lower-cased. With N documents that have a term and L terms in all
of them, a term held by ``df`` documents weighs ``floor(1000*ln((2N+2)/(2df+1)))``.
A document of n terms that holds it tf times adds, with
``m = 50 + 50*n*N div L``, the weight times ``10^9*tf div (1000*tf + 20*m)``.

The terms of all documents are counted once, against the items' vocabulary only.
Then every task multiplies two dense tiles, the weights of up to ``TILE_ITEMS``
items and the impacts of ``TILE_DOCS`` documents, for up to ``TILE_TERMS`` terms
at a time. A weight stays below 2^16 and an impact below 2^20, so a tile's sums
stay below 2^48: floating point adds them exactly, in any order. Each task keeps
the best documents per item, and only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField

from tagsage.llm.storage import store
from tagsage.llm.textbatch import ALPHANUMERIC, LOWER, Texts, find_words, hash_spans, pieces

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TILE_ITEMS, TILE_DOCS, TILE_TERMS = 256, 512, 4096
#: Terms of items that go to the tasks at once; larger sets of items are searched in several passes.
PASS_TERMS = 100_000
#: Groups in which an item's results are cut down before they meet.
SPREAD = 16


def item_terms(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``item_id, term``: the distinct terms of each item; rows that share an id are one item."""
    lower = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)))
    return items.select(F.col(id_column).alias("item_id"), F.explode(terms).alias("term")).distinct()


class Vocabulary:
    """The terms of some items by their hashes, and which item holds which."""

    def __init__(self, pairs: list[Row]):
        texts = next(pieces(pa.array([p.term for p in pairs]), 1 << 62))
        hashes = hash_spans(texts.data, texts.bounds[:-1], texts.bounds[1:])
        self.hashes, term = np.unique(hashes, return_inverse=True)
        self.items = list(dict.fromkeys(p.item_id for p in pairs))
        numbers = {item: n for n, item in enumerate(self.items)}
        item = np.array([numbers[p.item_id] for p in pairs])
        order = np.argsort(item, kind="stable")
        self.item, self.term = item[order], term[order]

    def count(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Each text's number of terms, and (text, term, occurrences) for terms of the vocabulary."""
        words = find_words(texts, ALPHANUMERIC)
        hashes = hash_spans(LOWER[texts.data], words.starts, words.ends)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[place] == hashes
        keys, counts = np.unique(words.text_of()[known] * len(self.hashes) + place[known], return_counts=True)
        return np.diff(words.bounds), keys // len(self.hashes), keys % len(self.hashes), counts

    def tiles(self, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The first item, the terms and the dense weights (items by terms) of each tile."""
        for first in range(0, len(self.items), TILE_ITEMS):
            part = slice(*np.searchsorted(self.item, [first, first + TILE_ITEMS]))
            terms, column = np.unique(self.term[part], return_inverse=True)
            for begin in range(0, len(terms), TILE_TERMS):
                chosen = (column >= begin) & (column < begin + TILE_TERMS)
                some = terms[begin : begin + TILE_TERMS]
                dense = np.zeros((min(TILE_ITEMS, len(self.items) - first), len(some)))
                dense[self.item[part][chosen] - first, column[chosen] - begin] = weights[some[column[chosen] - begin]]
                yield first, some, dense


def _int_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _counted(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_terms, terms, counts``, the last two for terms of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                size, text, term, counts = vocabulary.count(texts)
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(size, pa.int64()), _int_lists(term, bounds), _int_lists(counts, bounds)],
                    names=["doc_id", "n_terms", "terms", "counts"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>")


def _term_weights(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """The number of documents with terms, the number of their terms and the weight of each vocabulary term."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            total[:size] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=size)
            n_terms = batch.column(0).to_numpy()
            total[size:] += [np.count_nonzero(n_terms), n_terms.sum()]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    sums = counted.select("n_terms", "terms").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row.term: row.n for row in sums.collect()}
    n_docs, n_terms = found.pop(size, 0), found.pop(size + 1, 0)
    weights = np.zeros(size)
    for term, held in found.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    return n_docs, n_terms, weights


def _cut(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each item, and the place of each item's last one."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _scored(counted: DataFrame, vocabulary: Vocabulary, totals: tuple[int, int, np.ndarray], k: int, item_id: StructField) -> DataFrame:
    """The ``k`` best documents of each item within each task."""
    ids = pa.array(vocabulary.items, to_arrow_type(item_id.dataType))
    n_docs, all_terms, weights = totals

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = list(vocabulary.tiles(weights))
        column = np.zeros(len(vocabulary.hashes), np.int64)
        least = np.ones(len(vocabulary.items), np.int64)
        best = None
        for batch in (b.slice(at, TILE_DOCS) for b in batches for at in range(0, b.num_rows, TILE_DOCS)):
            length = [50 + 50 * n * n_docs // all_terms if n else 50 for n in batch.column(1).to_pylist()]
            term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * np.array(length)[doc])
            total = np.zeros((len(vocabulary.items), batch.num_rows), np.int64)
            for first, terms, dense in tiles:
                column[:] = -1
                column[terms] = np.arange(len(terms))
                place = column[term]
                inside = place >= 0
                present, row = np.unique(place[inside], return_inverse=True)
                impacts = np.zeros((len(present), batch.num_rows))
                impacts[row, doc[inside]] = impact[inside]
                total[first : first + len(dense)] += (dense[:, present] @ impacts).astype(np.int64)
            if batch.num_rows > k:
                kth = np.partition(total, -k, axis=1)[:, -k]
                item, doc = np.nonzero(total >= np.maximum(least, kth)[:, None])
            else:
                item, doc = np.nonzero(total >= least[:, None])
            if not len(item):
                continue
            rows = pa.table({"item": item, "doc_id": batch.column(0).take(pa.array(doc)), "score": total[item, doc]})
            best = _cut(rows if best is None else pa.concat_tables([best, rows]), k)
            item, scores = best["item"].to_numpy(), best["score"].to_numpy()
            full = np.flatnonzero(np.arange(len(item)) - np.searchsorted(item, item) == k - 1)
            least[item[full]] = scores[full]
        if best is not None:
            yield from pa.table({"item_id": ids.take(best["item"].combine_chunks()), "doc_id": best["doc_id"], "score": best["score"]}).to_batches()

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(score, f"item_id {item_id.dataType.simpleString()}, doc_id {kind}, score long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents of each item.

    ``items`` has ``item_id, text`` and ``docs`` has ``doc_id, text``; other columns
    are ignored. Documents of equal score are in the order of their ids, null ids
    last. Only scores above 0 count, so a null or empty text, or a text without a
    term, is never found, and such an item has no results. Item rows that share
    an id are one item with the terms of all of them. Repeated document rows are
    ranked one by one. Texts are read whole; a long one is one sparse row of
    counts. Terms are told apart by 64-bit hashes.
    """
    pairs = store(item_terms(items))
    item_id = pairs.schema["item_id"]
    passes = -(-pairs.count() // PASS_TERMS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranked = []
    for number in range(passes):
        some = pairs.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        if some:
            vocabulary = Vocabulary(some)
            counted = store(_counted(docs, vocabulary))
            totals = _term_weights(counted, len(vocabulary.hashes))
            ranked.append(_scored(counted, vocabulary, totals, k, item_id))
    if not ranked:
        return docs.sparkSession.createDataFrame([], f"item_id {item_id.dataType.simpleString()}, rank int, doc_id {kind}, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    near = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id", "score"), F.lit(SPREAD))).orderBy(*order)
    last = Window.partitionBy("item_id").orderBy(*order)
    found = reduce(DataFrame.union, ranked).withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= k)
    return found.withColumn("rank", F.row_number().over(last)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
