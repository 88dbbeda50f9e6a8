"""The tables that a streaming job writes, and streams over them.

Two kinds of stream are written. Rows that only ever get added (parsed lines,
tag occurrences of posts) go through Spark's own Parquet sink, which lists each
micro-batch once. Tables that change hold, per micro-batch, the rows that Spark's
keyed state reports as changed; the newest batch of a key is its current state.
A micro-batch that is replayed after a stop writes the same rows again, and
reading drops the copies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsage.sources import snapshots

BATCH = "_batch"
# Input that one micro-batch takes where no number of files is given.
BATCH_BYTES = 1 << 30


def stream_source(spark: SparkSession, path: str, schema: str = "value string", fmt: str = "parquet",
                  files_per_batch: int | None = 1) -> DataFrame:
    """A file stream over ``path``; a single file is read through a glob that
    matches only it, since the file source wants folders. Without ``files_per_batch``
    a micro-batch takes files up to ``BATCH_BYTES``, so the number of batches follows
    the size of the input and not how many files it came in."""
    fs, p = snapshots.filesystem(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.option(*limit)
    if fmt == "parquet":
        return reader.schema(schema).parquet(path)
    return reader.text(path)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the rows of the latest batch that wrote it. The latest batch comes
    from an aggregation, so a key with many rows never lands in one task."""
    last = rows.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.max(BATCH).alias("_last"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return rows.join(last, same & (F.col(BATCH) == F.col("_last")), "left_semi").distinct().drop(BATCH)


@dataclass(frozen=True)
class Outputs:
    """The tables of one streaming job under ``root``, each with the checkpoint of
    the query that writes it. Every call handles all input available, then returns."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _finish(self, writer, name: str) -> None:
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        writer.trigger(availableNow=True).start().awaitTermination()

    def add(self, name: str, stream: DataFrame) -> DataFrame:
        """Append the rows of ``stream`` to a table, each exactly once; returns the table."""
        self._finish(stream.writeStream.format("parquet").option("path", self.path(name)), name)
        return self.spark.read.schema(stream.schema).parquet(self.path(name))

    def change(self, name: str, keys: list[str], schema: T.StructType | str, stream: DataFrame,
               rows_of: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
        """Write the changed rows of each micro-batch, as ``rows_of`` makes them; returns the current table."""
        empty = self.spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("bigint"))
        empty.write.mode("ignore").parquet(self.path(name))

        def write(batch: DataFrame, batch_id: int) -> None:
            rows_of(batch).withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(self.path(name))

        self._finish(stream.writeStream.outputMode("update").foreachBatch(write), name)
        return newest(self.spark.read.schema(empty.schema).parquet(self.path(name)), keys)

    def follow(self, name: str, schema: T.StructType | str) -> DataFrame:
        """A stream over the rows written to one of these tables."""
        return self.spark.readStream.schema(schema).parquet(self.path(name))
