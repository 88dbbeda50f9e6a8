"""User profiles: typed rows with the spec's defaults, lookups and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsage.functions.columns import snake_case
from tagsage.sources.spec import SpecField
from tagsage.sources.xmlrows import parse_row_lines, row_lines, well_formed

# The profile key column; the spec calls it Id.
KEY = "user_id"


def profile_column(name: str) -> str:
    return KEY if name == "Id" else snake_case(name)


# The order of profile columns. Rows of a spec table carry no order, so the
# columns follow this list; attributes outside it come after, by name.
PROFILE_ORDER = [
    "Id", "DisplayName", "Views", "DownVotes", "LastAccessDate", "Reputation", "UpVotes",
    "CreationDate", "AboutMe", "ProfileImageUrl", "WebsiteUrl", "Location", "Age", "AccountId",
]


def _position(name: str) -> tuple[int, str]:
    return (PROFILE_ORDER.index(name), "") if name in PROFILE_ORDER else (len(PROFILE_ORDER), name)


def profile_columns(fields: list[SpecField]) -> list[str]:
    """Profile column names: the key first, then the fixed attribute order."""
    names = sorted((f.name for f in fields if f.name != "Id"), key=_position)
    return [KEY] + [profile_column(n) for n in names]


def typed_profiles(parsed: DataFrame, fields: list[SpecField], *more: Column) -> DataFrame:
    """A typed profile per parsed user row line (``attrs`` and ``reason``)."""
    cols: dict[str, Column] = {}
    for f in fields:
        raw = F.col(f"attrs.`{f.name}`")
        if f.is_integer:
            default = F.lit(f.default_value or "0").cast("bigint")
            # A present value keeps its cast; only an absent one takes the default.
            cols[profile_column(f.name)] = F.when(raw.isNull(), default).otherwise(raw.cast("bigint"))
        else:
            cols[profile_column(f.name)] = F.coalesce(raw, F.lit(f.default_value))
    ordered = [cols[c].alias(c) for c in profile_columns(fields)]
    return well_formed(parsed).select(*ordered, *more)


def profiles_from_parsed(parsed: DataFrame, fields: list[SpecField]) -> DataFrame:
    """One typed profile per user from parsed user row lines."""
    return typed_profiles(parsed, fields).dropDuplicates([KEY])


def project_user_profiles(lines: DataFrame, fields: list[SpecField]) -> DataFrame:
    """One typed profile per distinct user ``Id`` from raw user-dump lines.

    Every spec attribute becomes a snake-case column; an absent attribute takes
    the spec default; code ``I`` is cast to bigint; strings stay untrimmed.
    Attributes outside the spec are dropped. Repeated lines of one user are
    identical, so one row per key is kept.
    """
    names = [f.name for f in fields]
    if "Id" not in names:
        raise ValueError("the user spec must name the Id attribute")
    return profiles_from_parsed(parse_row_lines(row_lines(lines), names), fields)


def lookup_profiles_by_keys(profiles: DataFrame, keys: DataFrame) -> DataFrame:
    """Profiles of the listed ``user_id`` values; repeats and unknown ids give
    nothing extra. ``keys`` may be any size: a semi join never multiplies rows."""
    return profiles.join(keys.select(F.col(KEY)).distinct(), KEY, "left_semi")


def filter_any_contains(profiles: DataFrame, needles: dict[str, str]) -> DataFrame:
    """Profiles where any named column, read as text and lower-cased, contains
    its lower-cased search text. An empty mapping keeps nothing."""
    if not needles:
        return profiles.where(F.lit(False))
    cond = None
    for column, text in needles.items():
        hit = F.lower(F.col(column).cast("string")).contains(text.lower())
        cond = hit if cond is None else (cond | hit)
    return profiles.where(F.coalesce(cond, F.lit(False)))


def profile_json_fields(fields: list[SpecField]) -> list[Column]:
    """Profile columns under their spec names, for JSON documents."""
    return [F.col(profile_column(f.name)).alias(f.name) for f in fields]


def export_profiles_json(profiles: DataFrame, fields: list[SpecField]) -> DataFrame:
    """``row_key, value``: one JSON object per profile with its serving address
    (``Col_Key`` the id as a number, family ``Profile_F``, qualifier ``Profile``)."""
    doc = F.struct(
        F.col(KEY).alias("Col_Key"),
        F.lit("Profile_F").alias("Col_Family"),
        F.lit("Profile").alias("Col_Name"),
        *profile_json_fields(fields),
    )
    return profiles.select(F.col(KEY).cast("string").alias("row_key"), F.to_json(doc).alias("value"))
