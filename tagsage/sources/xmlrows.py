"""XML row lines: selection, validation with a quarantine, and parsing.

A dump line holds one ``<row Id="..." ... />`` element with all data in
attributes. Parsing runs per row inside the JVM with ``from_xml``:

* ``ignoreSurroundingSpaces=false`` keeps padded values such as ``' x '``;
* ``attributePrefix=''`` gives attributes their plain names;
* ``mode=PERMISSIVE`` with a corrupt-record column marks lines the XML parser
  rejects (a bare ``&`` or ``<``, an unknown entity, a repeated attribute, a
  bad character reference, a cut-off element) instead of failing the job.

The XML parser stops after the first element, so a structural pattern also
requires the line to be exactly one ``row`` element with nothing after it.
Lines that fail either test go to the quarantine with a short reason; no bad
line aborts a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsage.functions.columns import leading_ws_stripped

ROW_PREFIX = "<row Id="
CORRUPT = "_corrupt_line"

XML_OPTIONS = {
    "rowTag": "row",
    "attributePrefix": "",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}

_WS = r"[ \t\r\n]"
# One element named row: attributes with quoted values, then "/>" (or an
# immediate closing tag), and only white space after it. Possessive
# quantifiers keep the match linear on long or cut-off lines.
_ONE_ROW_ELEMENT = (
    rf"^<row(?:{_WS}++[^ \t\r\n=/>\"'<&]++{_WS}*+={_WS}*+(?:\"[^\"]*+\"|'[^']*+'))*+"
    rf"{_WS}*+(?:/>|></row{_WS}*+>){_WS}*+$"
)
# Attribute names, each match consuming its quoted value so that text such as
# a="b" inside a value is never taken for an attribute.
ATTRIBUTE_NAME = r"([^ \t\r\n=/>\"'<&]+)[ \t\r\n]*=[ \t\r\n]*(?:\"[^\"]*\"|'[^']*')"
# An attribute's name and its quoted value.
ATTRIBUTE = r"([^ \t\r\n=/>\"'<&]+)[ \t\r\n]*=[ \t\r\n]*(\"[^\"]*\"|'[^']*')"
_BAD_REFERENCE = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
_RAW_LT_IN_VALUE = r"=[ \t\r\n]*(?:\"[^\"]*<|'[^']*<)"


def is_row_line(line: Column, match: str = "prefix") -> Column:
    """Row-line test on a stripped line.

    ``prefix`` (the default): over 9 bytes and starting with ``<row Id=``, so
    rows whose first attribute is not ``Id`` are skipped. ``contains``: the
    text ``<row Id=`` anywhere, with no length test.
    """
    if match == "prefix":
        return (F.octet_length(line) > 9) & line.startswith(ROW_PREFIX)
    if match == "contains":
        return line.contains(ROW_PREFIX)
    raise ValueError(f"unknown match {match!r}")


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores before the XML parse when the input has at
    most a quarter as many partitions as the cluster runs tasks at once.

    Splittable text and Parquet are cut into splits of at most
    ``spark.sql.files.maxPartitionBytes``, so a large input has far more
    partitions than cores and is never shuffled here. Inputs that are read
    one task per file (gzip) or are tiny fall under the bound; for them a
    round-robin shuffle is what lets every core take part in the parse.
    A stream keeps the partitions of its files.
    """
    if lines.isStreaming:
        return lines
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() * 4 <= parallelism:
        return lines.repartition(parallelism)
    return lines


def row_lines(lines: DataFrame, match: str = "prefix") -> DataFrame:
    """Keep row lines, leading white space stripped: ``DataFrame[line]``.

    Malformed row lines are kept; only parsing judges them. Extra columns of
    ``lines`` (such as a dump name) are carried along.
    """
    extra = [c for c in lines.columns if c != "value"]
    stripped = spread(lines).select(*extra, leading_ws_stripped("value").alias("line"))
    return stripped.where(is_row_line(F.col("line"), match))


def _schema(fields: list[str]) -> T.StructType:
    cols = [T.StructField(f, T.StringType()) for f in fields]
    return T.StructType(cols + [T.StructField(CORRUPT, T.StringType())])


def parse_row_lines(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Parse row lines into ``attrs`` (a struct of the named attributes as
    decoded strings, null when absent) and ``reason`` (null when well-formed).

    The parse is done once per line: wrapping it in ``inline(array(...))``
    keeps the optimizer from copying the parser into each later predicate.
    """
    extra = [c for c in rows.columns]
    parsed = F.from_xml(F.col("line"), _schema(fields), XML_OPTIONS)
    found = F.regexp_extract_all("line", F.lit(ATTRIBUTE_NAME), 1)
    one = rows.select(F.inline(F.array(F.struct(*[F.col(c) for c in extra], parsed.alias("_x"), found.alias("_names")))))
    line, names = F.col("line"), F.col("_names")
    # Good lines pay for one structural match; the finer reasons are only
    # worked out for lines that fail.
    shape = F.when(
        ~line.rlike(r"/>[ \t\r\n]*$|</row[ \t\r\n]*>[ \t\r\n]*$"), F.lit("cut off: no element end")
    ).otherwise(F.lit("not exactly one row element"))
    rejected = F.col(f"_x.{CORRUPT}").isNotNull()
    reason = (
        F.when(~line.rlike(_ONE_ROW_ELEMENT), shape)
        .when(rejected & line.rlike(_BAD_REFERENCE), F.lit("bare & or unknown entity"))
        .when(rejected & (F.size(F.array_distinct(names)) < F.size(names)), F.lit("repeated attribute"))
        .when(rejected & line.rlike(_RAW_LT_IN_VALUE), F.lit("raw < in a value"))
        .when(rejected, F.lit("not well-formed XML"))
    )
    # the parser ignores case, so a field counts only if the line has its exact name
    attrs = F.struct(*[F.when(F.array_contains(names, f), F.col(f"_x.{f}")).alias(f) for f in fields])
    return one.select(*extra, attrs.alias("attrs"), reason.alias("reason"))


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def malformed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())
