"""The user schema spec: lines ``name:code:default``.

Code ``I`` is an integer attribute (bigint), anything else a string. The spec
decides which user attributes a profile keeps, their types and their defaults
when absent. Each line is a column of the profiles, so the lines are brought to
the driver once to build a projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_schema_spec(lines: DataFrame) -> DataFrame:
    """``DataFrame[name, type_code, default_value]``, one row per spec line.

    Nothing is trimmed; a missing piece is ``''``, and pieces after the third are ignored.
    """
    parts = F.split(F.col("value"), ":")
    return lines.select(
        parts.getItem(0).alias("name"),
        F.coalesce(F.get(parts, F.lit(1)), F.lit("")).alias("type_code"),
        F.coalesce(F.get(parts, F.lit(2)), F.lit("")).alias("default_value"),
    )


@dataclass(frozen=True)
class SpecField:
    """One spec line: attribute name, type code and default when absent."""

    name: str
    type_code: str
    default_value: str

    @property
    def is_integer(self) -> bool:
        return self.type_code == "I"


def spec_fields(spec: DataFrame) -> list[SpecField]:
    """The spec as a list, in line order, for building projections."""
    return [SpecField(r["name"], r["type_code"], r["default_value"]) for r in spec.collect()]
