"""Pack tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full ones and one shorter piece.
Of all pieces only the histogram of lengths reaches the driver. There, every
way to fill a sequence exactly with up to three pieces is a pattern, and
non-negative least squares finds how often to use each so that the patterns
use up the histogram. The most used ones are fitted again, so that rounding down
costs little. They take most pieces; the rest goes best-fit, longest first. The plan says
where the n-th piece of each length goes, and pieces are numbered per length
without a shuffle of their tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsage.llm.bytebpe import ByteTokens
from tagsage.llm.storage import store
from tagsage.llm.textbatch import pieces

#: Texts whose tokens a task holds at a time.
PIECE_BYTES = 4 << 20
#: Steps of the fit over all patterns, how many patterns stay per length and place, and steps of the fit over those.
#: More patterns or steps bring the plan nearer to the least number of sequences; what the fit leaves is packed best-fit.
FIRST_ROUNDS, PER_LENGTH, LAST_ROUNDS = 200, 4, 2000
#: Numbers of (task, length) offsets that may be sent to all tasks; beyond it they are joined by a shuffle.
MAX_BROADCAST_ROWS = 250_000

Pattern = tuple[int, ...]


def exact_patterns(capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` with one to three lengths, longest first, padded with zeros."""
    first, second = np.meshgrid(np.arange(1, capacity + 1), np.arange(capacity + 1), indexing="ij")
    third = capacity - first - second
    valid = (first >= second) & (second >= third) & (third >= 0)
    return np.stack([first[valid], second[valid], third[valid]], axis=1)


def _used(patterns: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """How many pieces of each length the patterns take."""
    total = np.bincount(patterns.ravel(), np.repeat(times, 3), size)
    total[0] = 0
    return total


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray, weights: np.ndarray, rounds: int) -> np.ndarray:
    """How often to use each pattern so that they take the pieces of the histogram:
    non-negative least squares by accelerated projected gradient steps.
    ``weights``, of 1 at most, say how much a missed piece of each length counts."""
    size, goal = len(histogram), histogram.astype(float)
    direction = np.ones(len(patterns))
    for _ in range(15):  # the largest eigenvalue bounds the step
        direction = _used(patterns, direction, size)[patterns].sum(axis=1)
        largest = np.linalg.norm(direction)
        direction /= largest
    times = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(rounds):
        error = weights * (goal - _used(patterns, ahead, size))
        moved = np.maximum(ahead + error[patterns].sum(axis=1) / (1.05 * largest), 0)
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        if (ahead - moved) @ (moved - times) > 0:
            ahead, faster = moved, 1.0
        else:
            ahead = moved + (speed - 1) / faster * (moved - times)
        times, speed = moved, faster
    return times


def _most_used(patterns: np.ndarray, times: np.ndarray, per_length: int) -> np.ndarray:
    """The patterns most used for some length: as longest, as second and as third piece."""
    order = np.argsort(-times, kind="stable")
    keep = np.zeros(len(patterns), bool)
    for lengths in patterns[order].T:
        by_length = np.argsort(lengths, kind="stable")
        place = np.arange(len(order)) - np.searchsorted(lengths[by_length], lengths[by_length])
        keep[order[by_length[place < per_length]]] = True
    return patterns[keep]


def pack_best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Best fit, longest first, for all pieces of a length at once: patterns and how often each is used."""
    space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        for room in sorted(r for r in space if r >= length):
            fit = room // length
            while left and space[room]:
                pattern, count = space[room].pop()
                full = min(count, left // fit)
                part = left - full * fit if full < count else 0
                left -= full * fit + part
                for pieces_in, bins in ((fit, full), (part, int(part > 0)), (0, count - full - (part > 0))):
                    if bins:
                        space[room - pieces_in * length].append((pattern + (length,) * pieces_in, bins))
                if full < count:
                    break
        fit = capacity // length
        for pieces_in, bins in ((fit, left // fit), (left % fit, int(left % fit > 0))):
            if bins:
                space[capacity - pieces_in * length].append(((length,) * pieces_in, bins))
    return [group for groups in space.values() for group in groups]


def _plan(histogram: np.ndarray, patterns: np.ndarray, weights: np.ndarray) -> list[tuple[Pattern, int]]:
    left = histogram.copy()
    patterns = _most_used(patterns, fit_patterns(left, patterns, weights, FIRST_ROUNDS), PER_LENGTH)
    times = np.floor(fit_patterns(left, patterns, weights, LAST_ROUNDS) + 1e-6).astype(np.int64)
    plan = []
    for p in np.argsort(-times, kind="stable")[: np.count_nonzero(times)].tolist():
        pattern = patterns[p][patterns[p] > 0]
        lengths, needed = np.unique(pattern, return_counts=True)
        count = int(min(times[p], (left[lengths] // needed).min()))
        if count:
            left[lengths] -= count * needed
            plan.append((tuple(pattern.tolist()), count))
    return plan + pack_best_fit(left, len(left) - 1)


def plan_sequences(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Patterns of lengths and how often each is used, which together use up the histogram exactly.

    ``histogram[n]`` counts pieces of length n, up to the length of a sequence. Where
    short pieces can't fill up all long ones, it helps to fit the long ones
    more closely; both fits are made, and the one with fewer sequences counts.
    """
    pieces_of = histogram.astype(np.int64)
    pieces_of[0] = 0
    patterns = exact_patterns(len(histogram) - 1)
    share = np.arange(len(histogram)) / (len(histogram) - 1)
    plans = [_plan(pieces_of, patterns, weights) for weights in (np.ones(len(share)), share**2)]
    return min(plans, key=lambda plan: sum(count for _, count in plan))


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, plan: list[tuple[Pattern, int]], capacity: int):
        following = np.zeros(capacity + 1, np.int64)
        rows, sequence = [], 0
        for pattern, count in plan:
            offset = 0
            for length in pattern:
                rows.append((length, following[length], sequence, offset))
                following[length] += count
                offset += length
            sequence += count
        table = np.array(rows, np.int64).reshape(-1, 4)
        table = table[np.lexsort((table[:, 1], table[:, 0]))]
        self.keys, self.first = table[:, 0] << 48 | table[:, 1], table[:, 1]
        self.sequence, self.offset = table[:, 2], table[:, 3]

    def __call__(self, length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(self.keys, length.to_numpy() << 48 | number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": self.sequence[at] + number.to_numpy() - self.first[at], "offset": self.offset[at]})


def cut_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int, end_id: int, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids, task, nth``: the tokenised pieces, each
    with the task that made it and its number among the task's pieces of its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(tokenizer_file, end_id)
        task, seen = TaskContext.get().partitionId(), np.zeros(sequence_length + 1, np.int64)
        for batch in batches:
            for texts in pieces(batch.column(1), PIECE_BYTES):
                ids = [tokens(text) for text in batch.column(1).slice(texts.first, len(texts)).to_pylist()]
                size = np.array([len(x) for x in ids])
                count = -(-size // sequence_length)
                doc = np.repeat(np.arange(len(ids)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                first = (size - (count - 1) * sequence_length)[doc]
                length = np.where(piece == 0, first, sequence_length)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                nth = np.empty(len(length), np.int64)
                nth[order] = seen[ordered] + np.arange(len(length)) - np.searchsorted(ordered, ordered)
                seen += np.bincount(length, minlength=len(seen))
                bounds = np.concatenate([[0], np.cumsum(length) * 4])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(doc + texts.first)), pa.array(piece, pa.int32()),
                        pa.array(np.where(piece == 0, 0, first + (piece - 1) * sequence_length)), pa.array(length),
                        pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids))],
                        ).cast(pa.binary()),
                        pa.array(np.full(len(doc), task)), pa.array(nth),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids", "task", "nth"],
                )

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, task long, nth long")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``ids`` are the piece's tokens as little-endian unsigned 32-bit integers,
    ``start`` its place in its document and ``offset`` in its sequence. Only
    documents over ``sequence_length`` are cut; their first piece is the shorter
    one. Every row of ``docs`` is packed, repeated rows and rows with a null id
    too. A null or empty text has one token, the closing one. An empty table gives
    no rows. Columns other than the two named are ignored. A text's tokens are
    held at once by the task that reads it, however long it is.
    """
    cut = store(cut_documents(docs, tokenizer_file, sequence_length, end_id, id_column, text_column))
    counts = store(cut.groupBy("task", "length").agg(F.count("*").alias("n")))
    histogram = np.zeros(sequence_length + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row.length] = row.n
    places = Places(plan_sequences(histogram), sequence_length)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    place = F.pandas_udf(places.__call__, "sequence_id long, offset long")
    numbered = cut.join(offsets, ["task", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return numbered.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
