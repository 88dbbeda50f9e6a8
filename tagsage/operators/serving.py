"""The keyed serving table of cells.

A cell's address is ``(row_key, family, qualifier)`` and its value the whole
JSON line. Batches (``load_id``) apply in ascending order: a later batch
replaces a cell at the same address, and within one batch the greatest value
in binary string order wins, so the result never depends on line order or
partitioning. Applying a batch twice changes nothing.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDRESS = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "load_id"]


def upsert_cells(cells: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """``row_key, family, qualifier, value, load_id``: the table after applying
    ``cells`` (``load_id, row_key, family, qualifier, value``) on top of
    ``table``.

    One aggregation by address takes the maximum of ``(load_id, value)``: the
    last batch holding the address, and the greatest value within it. It is
    partial per task, so an address repeated very often costs one row per
    task in the shuffle.
    """
    incoming = cells.select(*CELL_COLUMNS)
    if table is not None:
        incoming = table.select(*CELL_COLUMNS).unionByName(incoming)
    best = F.max(F.struct("load_id", "value"))
    return incoming.groupBy(*ADDRESS).agg(best.alias("_b")).select(
        *ADDRESS, F.col("_b.value").alias("value"), F.col("_b.load_id").alias("load_id")
    )


def batch_cells(cells: DataFrame, load_id: int) -> DataFrame:
    """``row_key, family, qualifier, value`` of one batch, one row per address."""
    one = cells.where(F.col("load_id") == load_id)
    return one.groupBy(*ADDRESS).agg(F.max("value").alias("value"))


def decode_score_pairs(table: DataFrame) -> DataFrame:
    """``family, row_key, position, tag, user_id, percentile`` from stored pair
    lists: leaderboard cells (``Score_F``: ``Users`` as ``[percentile, user]``)
    and user-tag cells (``Tags_F``: ``Tags`` as ``[percentile, tag]``)."""
    pairs_schema = "Users array<array<string>>, Tags array<array<string>>"
    fam = F.col("family")
    stored = table.where(fam.isin("Score_F", "Tags_F")).select(
        "family", "row_key", F.from_json("value", pairs_schema).alias("_j")
    )
    pairs = F.when(fam == "Score_F", F.col("_j.Users")).otherwise(F.col("_j.Tags"))
    exploded = stored.select("family", "row_key", F.posexplode(pairs).alias("_p", "_pair"))
    is_score = fam == "Score_F"
    second = F.col("_pair").getItem(1)
    return exploded.select(
        "family",
        "row_key",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.when(is_score, F.col("row_key")).otherwise(second).alias("tag"),
        F.when(is_score, second).otherwise(F.col("row_key")).cast("bigint").alias("user_id"),
        F.col("_pair").getItem(0).cast("double").alias("percentile"),
    )


def lookup_cells_by_keys(table: DataFrame, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, family, qualifier, value`` of the listed keys at one family and
    qualifier; repeats and unknown keys add nothing."""
    cells = table.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    wanted = keys.select(F.col("row_key").cast("string")).distinct()
    return cells.join(wanted, "row_key", "left_semi").select("row_key", "family", "qualifier", "value")


@F.pandas_udf(T.StringType())
def without_users(values: pd.Series, places: pd.Series) -> pd.Series:
    """Leaderboard cells without the entries of ``Users`` at these places (from 0); null places change nothing."""

    def cut(value: str, gone) -> str:
        if gone is None:
            return value
        cell, gone = json.loads(value), set(gone)
        cell["Users"] = [entry for place, entry in enumerate(cell["Users"]) if place not in gone]
        return json.dumps(cell, ensure_ascii=False)

    return pd.Series([cut(v, p) for v, p in zip(values, places)], dtype=object)


def remove_departed_users(table: DataFrame, profiles: DataFrame) -> DataFrame:
    """The table without users who have no row in ``profiles(user_id)``: their profile
    and tag cells go, and so do their entries in leaderboards. All else stays as it
    is, an emptied leaderboard too. Removing them again changes nothing.
    """
    known = profiles.select(F.col("user_id").cast("string").alias("_user")).distinct()
    address = F.concat_ws("/", "family", "qualifier")
    own = table.where(address.isin("Profile_F/Profile", "Tags_F/Tags")).join(known, F.col("row_key") == F.col("_user"), "left_semi")
    boards = table.where(address == "Score_F/Score")
    users = F.from_json("value", "Users array<array<string>>")["Users"]
    entries = boards.select(F.col("row_key").alias("_board"), F.posexplode(users).alias("_place", "_entry"))
    listed = entries.select("_board", "_place", F.get("_entry", F.lit(1)).alias("_id")).where(F.col("_id").isNotNull())
    gone = listed.join(known, F.col("_id") == F.col("_user"), "left_anti").groupBy("_board").agg(F.collect_list("_place").alias("_gone"))
    kept = boards.join(gone, F.col("row_key") == F.col("_board"), "left").withColumn("value", without_users("value", "_gone"))
    others = table.where(~address.isin("Profile_F/Profile", "Tags_F/Tags", "Score_F/Score"))
    return own.select(*CELL_COLUMNS).unionByName(kept.select(*CELL_COLUMNS)).unionByName(others.select(*CELL_COLUMNS))
