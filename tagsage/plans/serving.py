"""Jobs on the keyed serving table: bulk loads, publishing a build, and
recreating a bucketed table.

The serving table is a Parquet snapshot ``row_key, family, qualifier, value,
load_id``. Loads never overwrite the snapshot they read: each writes a new
committed version next to it.
"""

from __future__ import annotations

import hashlib
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsage.operators import serving
from tagsage.plans.index import IndexBuild
from tagsage.sources import snapshots
from tagsage.sources.cells import classify_cell_lines, parse_cell_lines


def write_serving_snapshot(spark: SparkSession, root: str, cells: DataFrame,
                           base: str | None = None, quarantine: DataFrame | None = None,
                           note: str = "") -> str:
    """Apply ``cells`` on top of the snapshot at ``base`` (or an empty table) and
    commit the result as a new version under ``root``; returns its folder."""
    table = spark.read.parquet(f"{base}/cells") if base else None
    version = snapshots.new_version(root)
    result = serving.upsert_cells(cells, table)
    result.repartitionByRange("row_key").sortWithinPartitions(*serving.ADDRESS).write.parquet(f"{version}/cells")
    if quarantine is not None:
        quarantine.write.parquet(f"{version}/quarantine")
    snapshots.commit(spark, version, note)
    return version


def _load(spark: SparkSession, root: str, loads: DataFrame, extra: DataFrame | None = None,
          base: str | None = None, note: str = "") -> str:
    """Classify ``load_id, value`` lines once (the parse feeds both the cells
    and the quarantine, so it is persisted) and write a snapshot; ``extra``
    holds cells that need no parsing check."""
    classified = classify_cell_lines(loads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = classified.where(F.col("reason").isNull()).drop("reason")
        bad = classified.where(F.col("reason").isNotNull()).select("load_id", "value", "reason")
        cells = good if extra is None else good.unionByName(extra)
        return write_serving_snapshot(spark, root, cells, base, bad, note)
    finally:
        classified.unpersist()


def load_cell_batches(spark: SparkSession, root: str, loads: DataFrame, on_top: bool = True) -> str:
    """Parse ``load_id, value`` cell lines and apply them, by ascending load,
    on top of the newest committed snapshot under ``root`` (if ``on_top``).
    Bad lines go to the snapshot's quarantine. Loading the same batches again
    gives the same table."""
    base = snapshots.latest_version(spark, root) if on_top else None
    return _load(spark, root, loads, base=base)


def load_cell_files(spark: SparkSession, root: str, path: str) -> str:
    """Load a file or folder of JSON cell lines as the newest batch of the serving
    table under ``root``; returns the new snapshot's folder. Bad lines go to its quarantine."""
    base = snapshots.latest_version(spark, root)
    last = spark.read.parquet(f"{base}/cells").agg(F.max("load_id")).first()[0] if base else None
    lines = spark.read.text(path, lineSep="\n").select(F.lit((last or 0) + 1).cast("bigint").alias("load_id"), "value")
    return _load(spark, root, lines, base=base)


def stored_serving_table(spark: SparkSession, loads_path: str) -> str:
    """The committed serving snapshot of the cell batches at ``loads_path``
    (a table of ``load_id, value``), loaded only when none matches the input's
    current files; returns the snapshot folder."""
    key = hashlib.sha1(f"{loads_path}\n{snapshots.code_version()}".encode()).hexdigest()[:16]
    root = f"{snapshots.work_root(spark)}/serving/{key}"
    fingerprint = snapshots.input_fingerprint(spark, [loads_path])
    latest = snapshots.latest_version(spark, root)
    if latest is not None and snapshots.read_note(spark, latest) == fingerprint:
        return latest
    loads = spark.read.parquet(loads_path).select("load_id", "value")
    return _load(spark, root, loads, note=fingerprint)


def build_cells(spark: SparkSession, build: IndexBuild, load_id) -> DataFrame:
    """The exported cells of an index build as one batch ``load_id``."""
    lines = (
        spark.read.text(build.profiles_json)
        .unionByName(spark.read.text(build.leaderboards_json))
        .unionByName(spark.read.text(build.user_tags_json))
    )
    return parse_cell_lines(lines.select(F.lit(load_id).cast("bigint").alias("load_id"), "value"))


def publish_index(spark: SparkSession, root: str, build: IndexBuild, earlier_loads: DataFrame) -> str:
    """Load a build's cells as a new batch after every earlier batch.

    The new batch's ``load_id`` is one above the largest earlier load, so
    publishing the same build again yields the same table.
    """
    top = earlier_loads.agg(F.max("load_id").alias("m"))
    next_id = top.select(F.coalesce(F.col("m"), F.lit(0)) + 1).first()[0]
    return _load(spark, root, earlier_loads, extra=build_cells(spark, build, next_id))


_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def replace_keyed_table(spark: SparkSession, name: str, location_root: str, cells: DataFrame,
                        load_id: int = 1, buckets: int = 3) -> DataFrame:
    """Drop and recreate table ``name`` from one batch of cells, split into
    ``buckets`` buckets by row key and grouped into one folder per family.

    The new table data goes to a fresh folder under ``location_root``; the
    old table's files are left alone, only its catalog entry is dropped.
    """
    if not _TABLE_NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    batch = serving.batch_cells(cells, load_id)
    location = snapshots.new_version(location_root)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        batch.write.partitionBy("family")
        .bucketBy(buckets, "row_key")
        .sortBy("row_key")
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.table(name).select("row_key", "family", "qualifier", "value")
