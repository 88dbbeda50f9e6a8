"""Scalar column expressions.

Each helper returns a Column built only from JVM-side Spark functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a dump line may start with: space, tab, CR, LF, VT and FF.
LEADING_WS = r"^[ \t\r\n\x0B\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_ws_stripped(c: Column | str) -> Column:
    """The text with leading white space removed (``ltrim`` would keep tabs)."""
    return F.regexp_replace(_col(c), LEADING_WS, "")


def split_tags(c: Column | str) -> Column:
    """Split tag text such as ``<a><c++>`` into ``[a, c++]``.

    The text is cut at every ``>``; a piece counts when it has at least two
    characters and starts with ``<``, which is then dropped. Tags are neither
    trimmed nor case-folded and repeats are kept, so ``<a><a>`` gives two tags
    and ``<a> <b>`` gives only ``a``.
    """
    pieces = F.split(_col(c), ">")
    kept = F.filter(pieces, lambda p: (F.char_length(p) >= 2) & p.startswith("<"))
    return F.transform(kept, lambda p: p.substr(F.lit(2), F.char_length(p)))


def percentile_of_rank(user_count: Column | str, rank: Column | str) -> Column:
    """``(n - rank + 1) * 100 / n`` as a double, multiplying before dividing."""
    n = _col(user_count)
    return ((n - _col(rank) + 1) * 100).cast("double") / n.cast("double")


def round4(c: Column | str) -> Column:
    """Round a double to four decimal places on its exact binary value.

    ``format_number`` rounds half-even on the exact value, as formatting with
    ``%.4f`` does; ``round`` and ``bround`` round a decimal approximation and
    disagree on values such as 0.01875. The grouping commas are removed before
    casting back.
    """
    return F.regexp_replace(F.format_number(_col(c), 4), ",", "").cast("double")


def floor_div(a: str, b: str) -> Column:
    """Integer division of column ``a`` by column ``b`` rounded toward minus
    infinity, for a positive divisor.

    ``div`` truncates toward zero (-40000 div 6 is -6666); subtracting the
    non-negative remainder first makes the division exact, in integers.
    """
    return F.expr(f"(`{a}` - pmod(`{a}`, `{b}`)) div `{b}`")


_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """``DisplayName`` -> ``display_name``; ``Id`` -> ``id``."""
    return _CAMEL.sub("_", name).lower()
