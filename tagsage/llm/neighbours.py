"""Approximate nearest neighbours by cosine, from a few stable projections.

Vectors of length 1 are projected on a few random directions with normal
coefficients. The squared distance of two projections, over their true squared
distance, follows a chi-square law. A kd-tree over the projections deals the
vectors to cells. A query first searches its own cell and so learns how near its
neighbours are at least. It then goes on to other cells in the projected space
until the chi-square law says that a nearer vector so far away would be too
unlikely; within a cell, the same test picks the vectors worth verifying. All
results are true cosines of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIRECTIONS = 8
#: The value that a chi-square variable with ``DIRECTIONS`` degrees of freedom exceeds in 1 of 100 cases.
CHI_SQUARE_99 = 20.09


@dataclass(frozen=True)
class Cells:
    """A kd-tree over projected space: node i splits at ``cut[i]`` of dimension
    ``depth % DIRECTIONS``; its children are 2i + 1 and 2i + 2."""

    directions: np.ndarray
    cuts: np.ndarray
    levels: int

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions

    def find(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for level in range(self.levels):
            node = 2 * node + 1 + (points[:, level % DIRECTIONS] > self.cuts[node])
        return node - (2**self.levels - 1)

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """Cells that come as near as squared distance ``reach`` to a point."""
        node, gap = np.zeros(1, np.int64), np.zeros((1, DIRECTIONS))
        for level in range(self.levels):
            d = level % DIRECTIONS
            side = point[d] - self.cuts[node]
            right = side > 0
            near, far = 2 * node + 1 + right, 2 * node + 2 - right
            beyond = gap.copy()
            beyond[:, d] = np.maximum(beyond[:, d], np.abs(side))
            reached = (beyond**2).sum(axis=1) <= reach
            node, gap = np.concatenate([near, far[reached]]), np.concatenate([gap, beyond[reached]])
        return node - (2**self.levels - 1)


def fit_cells(vectors: DataFrame, size: int, count: int, cell_size: int, sample: int) -> Cells:
    """Fit the tree on at most ``sample`` vectors, chosen by a hash of their id."""
    directions = np.random.default_rng(11).standard_normal((size, DIRECTIONS))
    levels = max(0, min(14, int(np.ceil(np.log2(max(count, 1) / cell_size)))))
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()
    points = np.array([r[0] for r in rows]).reshape(-1, size) @ directions
    groups, cuts = [points], []
    for level in range(levels):
        middle = [float(np.median(g[:, level % DIRECTIONS])) if len(g) else 0.0 for g in groups]
        cuts += middle
        groups = [part for g, m in zip(groups, middle) for part in (g[g[:, level % DIRECTIONS] <= m], g[g[:, level % DIRECTIONS] > m])]
    return Cells(directions, np.array(cuts or [0.0]), levels)


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row per vector: ``id`` (the smallest), ``ids`` (the ``keep`` smallest) and ``vector``.

    Each batch sends on no more than that many copies of a vector.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            key = table["vector"].map(lambda v: np.asarray(v, np.float64).tobytes())
            table = table.assign(key=key).sort_values("id")
            kept = table[table.groupby("key").cumcount() < keep]
            yield pa.RecordBatch.from_pandas(kept[["id", "vector", "key"]], pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.float64())), ("key", pa.binary())]), preserve_index=False)

    thinned = rows.mapInArrow(thin, "id long, vector array<double>, key binary")
    return thinned.groupBy("key").agg(
        F.slice(F.array_sort(F.collect_set("id")), 1, keep).alias("ids"), F.first("vector").alias("vector")
    ).select(F.col("ids")[0].alias("id"), "ids", "vector")


def search_cells(visits: DataFrame, indexed: DataFrame, cells: Cells, keep: int) -> DataFrame:
    """The ``keep`` best candidates of each visited cell: (``query``, ``id``, ``score``).

    ``visits`` has (``cell``, ``query``, ``vector``, ``bound``): only vectors of a
    higher cosine than ``bound`` are wanted.
    """

    def search(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(members):
            vectors = np.stack(members["vector"].to_numpy())
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            points, copies = cells.project(units), members["ids"].to_numpy()
            for query, vector, bound in zip(queries["query"], queries["vector"], queries["bound"]):
                unit = vector / np.linalg.norm(vector)
                near = np.arange(len(units))
                if bound > -1:
                    apart = ((points - cells.project(unit)) ** 2).sum(axis=1)
                    near = np.flatnonzero(apart <= CHI_SQUARE_99 * (2 - 2 * bound) + 1e-9)
                score = units[near] @ unit
                # ties with the last one count too: a smaller id may win
                last = np.sort(score)[-keep] if len(score) >= keep else -2.0
                best = near[score >= max(last, bound) - 1e-12]
                for i in best:
                    found.append((query, copies[i], float(units[i] @ unit)))
        rows = [(q, int(c), s) for q, ids, s in found for c in ids]
        return pd.DataFrame(rows, columns=["query", "id", "score"]).astype({"query": "int64", "id": "int64", "score": "float64"})

    return visits.groupBy("cell").cogroup(indexed.groupBy("cell")).applyInPandas(search, "query long, id long, score double")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, cell_size: int = 2000, sample: int = 50_000,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, itself left
    out: (``query_id``, ``rank`` from 1, ``vec_id``, ``score``), ties by smaller id.

    Both tables have an integer id and an array of numbers. Rows take no part if
    their id or vector is null, their vector is empty or zero or holds a null or
    non-finite number, or if it is not of the commonest size. Repeated rows count once.
    The tree is fitted on ``sample`` vectors; all are indexed.
    """

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return rows.filter(F.col("id").isNotNull() & fine)

    result = "query_id long, rank int, vec_id long, score double"
    rows, asked = usable(vectors), usable(queries)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    size, keep = common["size"], k + 1
    index = distinct_vectors(rows.filter(F.size("vector") == size), keep).checkpoint()
    cells = fit_cells(index, size, index.count(), cell_size, sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)) if len(batch) else np.zeros((0, size))
            cell = cells.find(cells.project(found / np.linalg.norm(found, axis=1, keepdims=True)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=[*batch.schema.names, "cell"])

    placed = index.mapInArrow(place, "id long, ids array<long>, vector array<double>, cell long")
    wanted = asked.filter(F.size("vector") == size).dropDuplicates(["id"])
    # equal vectors are searched for once
    one = wanted.groupBy("vector").agg(F.min("id").alias("query")).checkpoint()
    home = one.select(F.col("query").alias("id"), F.array("query").alias("ids"), "vector").mapInArrow(
        place, "id long, ids array<long>, vector array<double>, cell long"
    ).select("cell", F.col("id").alias("query"), "vector", F.lit(-1.0).alias("bound")).checkpoint()
    first = search_cells(home, placed, cells, keep).checkpoint()
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    bounds = first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == keep).select(F.col("query").alias("of"), F.col("score").alias("bound"))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                unit = np.array(row["vector"]) / np.linalg.norm(row["vector"])
                reach = CHI_SQUARE_99 * (2 - 2 * row["bound"]) + 1e-9 if row["bound"] > -1 else np.inf
                visit = [c for c in cells.within(cells.project(unit), reach).tolist() if c != row["cell"]]
                yield pa.RecordBatch.from_pylist(
                    [{**row, "cell": c} for c in visit],
                    pa.schema([("cell", pa.int64()), ("query", pa.int64()), ("vector", pa.list_(pa.float64())), ("bound", pa.float64())]),
                )

    started = home.drop("bound").join(bounds, F.col("query") == F.col("of"), "left").select("cell", "query", "vector", F.coalesce("bound", F.lit(-1.0)).alias("bound"))
    more = search_cells(started.mapInArrow(go_on, "cell long, query long, vector array<double>, bound double"), placed, cells, keep)
    best = first.union(more).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep).drop("rank")
    # from the vectors searched for back to all queries that have them
    mine = wanted.join(one.withColumnRenamed("vector", "same"), F.col("vector") == F.col("same")).select(F.col("id").alias("query_id"), F.col("query").alias("of"))
    pairs = mine.join(best, F.col("of") == F.col("query")).filter("id <> query_id")
    place_in = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("rank", place_in).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
