"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

Scores are inner products of whole-number vectors, so they are exact and ties
are real ones. Anchors and vectors are dealt into blocks of bounded size, and
each pair of blocks is searched by one task:

* The vectors of a block lie in buckets by falling length. A bucket whose
  longest vector can't reach an anchor's lowest useful score is passed over.
* Each bucket has a sorted list per coordinate. A score bounds the angle
  between anchor and vector, and that bounds every coordinate of the vector.
  The ranges of the anchor's largest coordinates are cut out of the lists and
  intersected; what is left is scored exactly.
* Where no list shortens the search, anchors are scored against the whole
  bucket in one matrix product.

The lowest useful score rises as better vectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsage.functions.columns import floor_div
from tagsage.llm.storage import store

#: Vectors per bucket, and coordinates looked at per anchor.
BUCKET, FOCUS = 2048, 4
#: Lists are intersected where the shortest one holds at most this share of the bucket.
SELECTIVE = 0.25
#: Components held by one block.
BLOCK_COMPONENTS = 1 << 20
#: Scores below this are sums that floating point adds exactly.
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``id, label, vector``: components times ``scale``, rounded down to whole numbers.

    Rows with a null label or id, a null vector, or a null, infinite or NaN
    component are left out. Of rows that share an id, the one with the smallest
    label and vector is kept.
    """
    component = F.col(vector_column)
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & component.isNotNull() & finite)
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return store(rows.groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_column).alias("label"), whole.alias("vector"))).alias("row")
    ).select("id", "row.label", "row.vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    column = column.combine_chunks()
    size = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where no sum can round, else in Python integers."""
    if np.linalg.norm(anchors.astype(float), axis=1).max() * np.linalg.norm(vectors.astype(float), axis=1).max() < EXACT:
        return (anchors.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return (anchors.astype(object) @ vectors.astype(object).T).astype(np.int64)


class Bucket:
    """Vectors of similar length with a sorted list per coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.longest = lengths[0]
        self.shortest = lengths[-1]
        direction = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(direction, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(direction.T, self.order, axis=1)
        self.place = np.empty_like(self.order)
        np.put_along_axis(self.place, self.order, np.arange(len(vectors))[None, :], axis=1)

    def ranges(self, coordinates: np.ndarray, values: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in its lists each anchor's feasible values begin and end.

        A vector within the angle of ``cosine`` of the anchor differs by no more
        than that angle from the anchor's own angle to each axis.
        """
        angle, axis = np.arccos(np.clip(cosine, -1, 1))[:, None], np.arccos(np.clip(values, -1, 1))
        low, high = np.cos(np.minimum(axis + angle, np.pi)) - 1e-9, np.cos(np.maximum(axis - angle, 0)) + 1e-9
        begin, end = np.zeros_like(coordinates), np.zeros_like(coordinates)
        for c in np.unique(coordinates):
            here = coordinates == c
            begin[here] = np.searchsorted(self.sorted[c], low[here], "left")
            end[here] = np.searchsorted(self.sorted[c], high[here], "right")
        return begin, end

    def candidates(self, coordinates: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The vectors in all of one anchor's ranges, starting from the shortest."""
        shortest = np.argmin(end - begin)
        found = self.order[coordinates[shortest], begin[shortest] : end[shortest]]
        for c, b, e in zip(coordinates, begin, end):
            place = self.place[c, found]
            found = found[(place >= b) & (place < e)]
        return found


def search_block(anchors: pa.Table, vectors: pa.Table, k: int, same_label: bool) -> pa.Table:
    """``query, id, score``: for each row of ``anchors`` (``query, id, label, vector,
    low, high``) its ``k`` best vectors with a score from ``low`` to ``high``, of its own
    label or of all others. Equal scores are in the order of ids."""
    width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in (anchors, vectors))
    seeking, offered = _matrix(anchors["vector"], width), _matrix(vectors["vector"], width)
    lengths = np.linalg.norm(offered.astype(float), axis=1)
    falling = np.argsort(-lengths, kind="stable")
    offered, lengths, label, ids = offered[falling], lengths[falling], vectors["label"].to_numpy()[falling], vectors["id"].to_numpy()[falling]
    own_label, own_id = anchors["label"].to_numpy(), anchors["id"].to_numpy()
    reach = np.linalg.norm(seeking.astype(float), axis=1)
    low, high = anchors["low"].to_numpy().copy(), anchors["high"].to_numpy()
    focus = np.argsort(-np.abs(seeking), axis=1, kind="stable")[:, :FOCUS]
    values = np.take_along_axis(seeking, focus, axis=1) / np.maximum(reach, 1e-300)[:, None]
    best = np.zeros((3, 0), np.int64)

    for start in range(0, len(offered), BUCKET):
        part = slice(start, start + BUCKET)
        bucket = Bucket(offered[part], lengths[part])
        # a negative score is reached by the shortest vectors at the widest angle
        length = np.where(low > 0, bucket.longest, bucket.shortest) * reach
        cosine = np.where(length > 0, low / np.maximum(length, 1e-300), np.where(low > 0, 2.0, -1.0))
        open_anchors = np.flatnonzero(cosine <= 1 + 1e-9)
        if not len(open_anchors):
            continue
        begin, end = bucket.ranges(focus[open_anchors], values[open_anchors], cosine[open_anchors])
        narrow = (end - begin).min(axis=1) <= SELECTIVE * len(bucket.order[0]) if width else np.zeros(len(open_anchors), bool)
        hits = []

        def keep(anchor: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
            fits = (score >= low[anchor]) & (score <= high[anchor]) & (own_id[anchor] != ids[part][vector])
            fits &= (own_label[anchor] == label[part][vector]) == same_label
            hits.append(np.stack([anchor[fits], ids[part][vector[fits]], score[fits]]))

        for i in np.flatnonzero(narrow):
            found = bucket.candidates(focus[open_anchors[i]], begin[i], end[i])
            if len(found):
                keep(np.full(len(found), open_anchors[i]), found, _scores(seeking[[open_anchors[i]]], offered[part][found])[0])
        wide = open_anchors[~narrow]
        for some in np.array_split(wide, -(-len(wide) // 1024)) if len(wide) else []:
            scores = _scores(seeking[some], offered[part])
            usable = (scores >= low[some, None]) & (scores <= high[some, None])
            usable &= (own_label[some, None] == label[part]) == same_label
            usable &= own_id[some, None] != ids[part]
            if scores.shape[1] > k:  # most hits fall behind the k-th best at once
                ranked = np.where(usable, scores, np.iinfo(np.int64).min)
                usable &= scores >= np.partition(ranked, -k, axis=1)[:, -k, None]
            anchor, vector = np.nonzero(usable)
            keep(some[anchor], vector, scores[anchor, vector])

        best = np.concatenate([best, *hits], axis=1)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        best, place = best[:, place < k], place[place < k]
        last = best[:, place == k - 1]
        low[last[0]] = np.maximum(low[last[0]], last[2])
    return pa.table({"query": anchors["query"].take(pa.array(best[0])), "id": best[1], "score": best[2]})


def _blocks(rows: DataFrame) -> int:
    """How many blocks hold these rows, each of bounded size."""
    total = rows.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    return max(1, -(-total // BLOCK_COMPONENTS))


def search(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``query, rank, id, score``: the ``k`` best vectors for every row of ``anchors``; see ``search_block``."""
    anchor_blocks, vector_blocks = _blocks(anchors), _blocks(vectors)

    def dealt(rows: DataFrame, key: str, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        # both sides need keys of the same type, or Spark deals equal ones to different tasks
        block = F.pmod(F.xxhash64(key), F.lit(own)).cast("int").alias(names[0])
        return rows.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1]))

    left = dealt(anchors, "query", anchor_blocks, vector_blocks, ("anchor_block", "vector_block"))
    right = dealt(vectors, "id", vector_blocks, anchor_blocks, ("vector_block", "anchor_block"))

    def search_pair(some: pa.Table, offered: pa.Table) -> pa.Table:
        if some.num_rows and offered.num_rows:
            return search_block(some, offered, k, same_label)
        return pa.table({"query": some["query"].slice(0, 0), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})

    keys, query = ["anchor_block", "vector_block"], anchors.schema["query"].dataType.simpleString()
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search_pair, f"query {query}, id long, score long")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id, label, vector`` as ``whole_vectors`` returns them, and
    ``anchors`` is the part of those rows to search for. An anchor's positives are its
    best-scoring other rows of the same label. A negative is a row of another label
    whose score is at least ``low_percent`` and at most ``high_percent`` of the positive's;
    the best ones are returned. Equal scores are in the order of ids. All sets may
    be smaller where there are fewer rows, and an anchor without a positive or a
    positive without a negative gives no row. Vectors of different sizes are
    compared as if the shorter one ended in zeros. Scores must stay below 2^56.
    """
    lowest, highest = -(1 << 62), 1 << 62
    everything = anchors.select(F.struct(F.col("id").alias("anchor_id")).alias("query"), "*", F.lit(lowest).alias("low"), F.lit(highest).alias("high"))
    found = search(everything, vectors, positives, same_label=True)
    shares = {"least": F.lit(-low_percent) * F.col("score"), "most": F.lit(high_percent) * F.col("score"), "hundred": F.lit(100)}
    pairs = found.withColumns(shares).select(
        F.col("query.anchor_id").alias("id"),
        F.struct("query.anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).alias("query"),
        (-floor_div("least", "hundred")).alias("low"), floor_div("most", "hundred").alias("high"),
    )
    windows = store(pairs.filter("low <= high").join(anchors, "id"))
    return search(windows, vectors, negatives, same_label=False).select(
        "query.anchor_id", "query.positive_id", "rank", F.col("id").alias("negative_id"), "query.positive_score", F.col("score").alias("negative_score"),
    )
