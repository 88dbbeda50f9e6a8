"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tagsage.sources.snapshots import work_root


def store(rows: DataFrame) -> DataFrame:
    """Write rows as Parquet to a new folder under ``scratch`` and read them back.

    This cuts their lineage as a checkpoint does, in a fraction of the space. The
    folder may be removed once all results that use it are written.
    """
    path = f"{work_root(rows.sparkSession)}/scratch/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
