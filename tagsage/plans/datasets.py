"""Dataset utilities: splitting a compressed dump and drawing trial samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagsage.operators.parsing import dump_attribute_profile
from tagsage.sources import snapshots

# Up to this many partitions, Spark's shuffle writes each row to its partition's
# file at once (spark.shuffle.sort.bypassMergeThreshold); beyond, it buffers them.
DIRECT_PARTS = 200


def repartition_dump(spark: SparkSession, lines: DataFrame, out_root: str, n: int = 1000) -> tuple[str, int]:
    """Rewrite a dump as ``n`` plain-text parts in a new folder so later jobs
    can split it (a gzip file is one task); line order is lost.

    ``lines`` come straight from files, since they are dealt by their place in them.
    A gzip file's only task deals them to at most ``DIRECT_PARTS`` tasks, which
    Spark does without sorting or holding lines; those tasks deal on to the parts.

    Returns the folder and the number of lines, counted while they are written;
    the folder's commit marker holds it too.
    """
    folder = snapshots.new_version(out_root)
    counted = Observation()
    placed = lines.select("value", F.monotonically_increasing_id().alias("_place")).repartition(min(n, DIRECT_PARTS), "_place")
    # Spark would join two repartitions that follow each other; the count keeps them apart.
    parts = placed.observe(counted, F.count(F.lit(1)).alias("lines"))
    if n > DIRECT_PARTS:
        parts = parts.repartition(n, "_place")
    parts.select("value").write.text(folder, lineSep="\n")
    count = counted.get["lines"]
    snapshots.commit(spark, folder, f"{count} lines")
    return folder, count


def occurrence_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``value`` and ``occurrence``: the file path and row number of each line.

    Parquet scans number rows within each file, so an occurrence names a line
    copy independently of how the input is split into tasks. Text scans have
    no row number, so text lines come without the column.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select(
            "value", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("occurrence")
        )
    return spark.read.text(path).select("value")


def sample_lines(lines: DataFrame, n: int = 100_000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, count)`` line occurrences drawn without replacement.

    Every occurrence gets a pseudo-random key and the ``n`` smallest keys are
    kept. The cut-off key is found from the keys alone: counts per range of keys
    tell in which range it lies, twice over, and only the few keys of the last
    range are sorted. No task and no driver ever holds the ``n`` keys.

    With an ``occurrence`` column (see ``occurrence_lines``) the key is a seeded hash
    of it, so the same seed and input give the same lines however the input is
    split; otherwise it hashes the line's number, repeatable for the same split.
    """
    occurrence = F.col("occurrence") if "occurrence" in lines.columns else F.struct(F.monotonically_increasing_id().alias("line"))
    numbered = lines.select("value", F.struct(F.xxhash64(F.lit(seed), occurrence).alias("h"), occurrence.alias("o")).alias("_k"))
    keys, left = numbered.select("_k"), n
    for shift in (48, 32):
        span = F.shiftright("_k.h", shift)
        before = 0
        for row in keys.groupBy(span.alias("span")).agg(F.count(F.lit(1)).alias("n")).orderBy("span").collect():
            if before + row["n"] >= left:
                break
            before += row["n"]
        else:
            return lines.select("value")
        keys, left = keys.where(span == row["span"]), left - before
    cut = keys.orderBy("_k").limit(left).agg(F.max("_k").alias("cut")).first()["cut"]
    if cut is None:
        return lines.select("value").limit(0)
    fields = numbered.schema["_k"].dataType["o"].dataType.fields
    bound = F.struct(
        F.lit(cut["h"]).alias("h"), F.struct(*[F.lit(cut["o"][f.name]).cast(f.dataType).alias(f.name) for f in fields]).alias("o")
    )
    return numbered.where(F.col("_k") <= bound).select("value")


def sample_dump(spark: SparkSession, lines: DataFrame, out_root: str, n: int = 100_000,
                seed: int = 0) -> tuple[str, int]:
    """Write a sample as text to a new folder; returns it and the total line
    count. ``lines`` has ``value`` and, best, ``occurrence``."""
    folder = snapshots.new_version(out_root)
    sample_lines(lines, n, seed).write.text(folder, lineSep="\n")
    total = lines.count()
    snapshots.commit(spark, folder, f"sample of {total} lines")
    return folder, total


def prepare_dump_file(spark: SparkSession, dump: str, path: str, out_root: str, parts: int = 1000,
                      n: int = 100_000, seed: int = 0) -> DataFrame:
    """Make one dump ready for work: ``dump, line_count, sample_count, required_attributes, optional_attributes``.

    ``path`` is a plain or gzip text file or a folder of parts. It is read once
    and written as ``parts`` plain-text parts under ``out_root``, since a gzip file
    can only be read by one task. The sample and the attribute names come from the
    parts. Parts and sample go to a new folder each.
    """
    folder, count = repartition_dump(spark, spark.read.text(path, lineSep="\n").select("value"), f"{out_root}/{dump}/parts", parts)
    lines = spark.read.text(folder, lineSep="\n")
    sample, _ = sample_dump(spark, lines, f"{out_root}/{dump}/sample", n, seed)
    drawn = spark.read.text(sample, lineSep="\n").count()
    profile = dump_attribute_profile(lines, dump)
    names = lambda required: F.array_sort(F.collect_list(F.when(F.col("required") == required, F.col("attribute"))))
    return profile.agg(names(True).alias("required_attributes"), names(False).alias("optional_attributes")).select(
        F.lit(dump).alias("dump"), F.lit(count).cast("bigint").alias("line_count"), F.lit(drawn).cast("bigint").alias("sample_count"),
        "required_attributes", "optional_attributes",
    )
