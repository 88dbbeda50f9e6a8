"""JSON cell lines for the keyed serving table.

Each line is one JSON object; its address is ``Col_Key`` (a string's content
or a number's JSON text, so ``42`` and ``"42"`` are the same key),
``Col_Family`` and ``Col_Name``. The whole line is the cell value. Lines that
are not JSON objects or lack an address field go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A line is read as the only element of an array, so that text behind the object makes it invalid.
_ADDRESS_SCHEMA = "cells array<struct<Col_Key: string, Col_Family: string, Col_Name: string>>, _bad_json string"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad_json", "allowSingleQuotes": "false"}
# The text of a number key as written; a quote inside a string has a backslash before it.
_NUMBER_KEY = r'(?<!\\)"Col_Key"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def classify_cell_lines(loads: DataFrame) -> DataFrame:
    """Add ``row_key``, ``family``, ``qualifier`` and ``reason`` (null for a
    good line) to ``DataFrame[load_id, value]``; one parse per line."""
    parsed = F.from_json(F.concat(F.lit('{"cells":['), F.col("value"), F.lit("]}")), _ADDRESS_SCHEMA, _JSON_OPTIONS)
    read = loads.select(F.inline(F.array(F.struct(F.col("load_id"), F.col("value"), parsed.alias("_p")))))
    one = read.select("load_id", "value", F.get("_p.cells", F.lit(0)).alias("_j"), F.size("_p.cells").alias("_n"), F.col("_p._bad_json").alias("_bad"))
    number = F.regexp_extract("value", _NUMBER_KEY, 1)
    same = F.coalesce(number.try_cast("double") == F.col("_j.Col_Key").try_cast("double"), F.lit(False))
    reason = (
        F.when(~F.col("value").rlike(r"^\s*\{"), F.lit("not a JSON object"))
        .when(F.col("_bad").isNotNull(), F.lit("not JSON"))
        .when((F.col("_n") != 1) | F.col("_j").isNull(), F.lit("not one JSON object"))
        .when(F.col("_j.Col_Key").isNull(), F.lit("no Col_Key"))
        .when(F.col("_j.Col_Family").isNull(), F.lit("no Col_Family"))
        .when(F.col("_j.Col_Name").isNull(), F.lit("no Col_Name"))
    )
    return one.select(
        "load_id",
        F.when(same, number).otherwise(F.col("_j.Col_Key")).alias("row_key"),
        F.col("_j.Col_Family").alias("family"),
        F.col("_j.Col_Name").alias("qualifier"),
        "value",
        reason.alias("reason"),
    )


def parse_cell_lines(loads: DataFrame) -> DataFrame:
    """Good cell lines: ``load_id, row_key, family, qualifier, value``."""
    c = classify_cell_lines(loads)
    return c.where(F.col("reason").isNull()).drop("reason")


def bad_cell_lines(loads: DataFrame) -> DataFrame:
    """The quarantine: ``load_id, value, reason``."""
    c = classify_cell_lines(loads)
    return c.where(F.col("reason").isNotNull()).select("load_id", "value", "reason")
