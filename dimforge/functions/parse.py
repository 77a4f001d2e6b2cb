"""Typed parsing of dirty landing values: dates, flags and numeric ids.

All parsers use built-in expressions and the ``try_`` family, so a bad value
gives NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from dimforge.functions.text import WS, _col, trim_ws

# Spellings of a missing value, compared after trimming and lower-casing.
MISSING_WORDS = ["", "nan", "none", "null"]

# Flag tokens, compared after trimming and lower-casing.
TRUE_TOKENS = ["true", "t", "yes", "y", "1", "on"]
FALSE_TOKENS = ["false", "f", "no", "n", "0", "off"]

# Date layouts tried in this order once separators are unified to one space.
# Year-first always means year, month, day; otherwise day-first wins.
DATE_LAYOUTS = [
    "yyyy M d",
    "d M yyyy",
    "M d yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d yyyy",
    "MMMM d yyyy",
    "d M yy",
    "M d yy",
]
# Each layout may carry a 24-hour time, or a 12-hour time with am/pm.
TIME_SUFFIXES = ["[ H:m[:s[.SSSSSS]]]", " h:m[:s] a"]

_ISO_HEAD = r"^\d{4}-\d{1,2}-\d{1,2}[T ]"
_ZONE_TAIL = r"(?i)(Z|UTC|GMT|[+-]\d{1,2}(:?\d{2})?)$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _ntz_from_pattern(s: Column, pattern: str) -> Column:
    # try_to_timestamp only exists for the session timestamp type, so it
    # serves as the guard and to_timestamp_ntz gives the zone-free value.
    return F.when(F.try_to_timestamp(s, F.lit(pattern)).isNotNull(), F.to_timestamp_ntz(s, F.lit(pattern)))


# Shape of the unified text, and the layouts (from DATE_LAYOUTS, in order)
# that can match it.  Dispatching on the shape first means each value is
# tried against at most two layouts instead of all of them.
_TIME = r"( \d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?( ?[AaPp][Mm])?)?$"
_SHAPES = [
    (r"^\d{4} \d{1,2} \d{1,2}" + _TIME, ["yyyy M d"]),
    (r"^\d{1,2} \d{1,2} \d{4}" + _TIME, ["d M yyyy", "M d yyyy"]),
    (r"^\d{1,2} \p{L}+ \d{4}" + _TIME, ["d MMM yyyy", "d MMMM yyyy"]),
    (r"^\p{L}+ \d{1,2} \d{4}" + _TIME, ["MMM d yyyy", "MMMM d yyyy"]),
    (r"^\d{1,2} \d{1,2} \d{2}" + _TIME, ["d M yy", "M d yy"]),
]


# What text must look like for a layout to have a chance.  A failed parse costs
# many times as much as this test.
_MONTH = "(0?[1-9]|1[0-2])"
_CHANCES = {
    "d M yyyy": r"^\d+ " + _MONTH + " ", "d M yy": r"^\d+ " + _MONTH + " ",
    "M d yyyy": "^" + _MONTH + " ", "M d yy": "^" + _MONTH + " ",
    "d MMM yyyy": r"^\d+ \p{L}{3} ", "MMM d yyyy": r"^\p{L}{3} ",
}


def _parse_spaced(spaced: Column) -> Column:
    twelve_hour = spaced.rlike(r"(?i)[ap]m$")
    out = F.lit(None).cast("timestamp_ntz")

    def parsed(layout: str, suffix: str) -> Column:
        value = _ntz_from_pattern(spaced, layout + suffix)
        return F.when(spaced.rlike(_CHANCES[layout]), value) if layout in _CHANCES else value

    for shape, layouts in reversed(_SHAPES):
        h24 = F.coalesce(*[parsed(layout, TIME_SUFFIXES[0]) for layout in layouts])
        h12 = F.coalesce(*[parsed(layout, TIME_SUFFIXES[1]) for layout in layouts])
        out = F.when(spaced.rlike(shape), F.when(twelve_hour, h12).otherwise(h24)).otherwise(out)
    return out


def _spaced(s: Column) -> Column:
    return trim_ws(F.regexp_replace(s, "(?U)[-/_," + WS[1:-1] + "]+", " "))


def parse_dates(c) -> Column:
    """Parse date text in mixed layouts to ``timestamp_ntz``.

    Missing spellings and anything unparseable or impossible (31/02/2024)
    give NULL.  ISO text with a time is cast directly, a zone offset being
    converted to UTC.  Everything else has runs of ``- / _ ,`` and spaces
    unified to one space, then the first matching layout of ``DATE_LAYOUTS``
    wins, each with an optional 24-hour or a 12-hour time.
    """
    s = trim_ws(_col(c).cast("string"))
    return (
        F.when(s.isNull() | F.lower(s).isin(MISSING_WORDS), F.lit(None).cast("timestamp_ntz"))
        .when(s.rlike(_ISO_HEAD), _iso(s))
        .otherwise(_parse_spaced(_spaced(s)))
    )


def parse_date_columns(df, columns: list[str]):
    """``parse_dates`` over several columns of ``df``, as successive
    projections so each step's expression stays small: trimmed text, then
    unified separators, then the parse."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    df = df.withColumns({f"_d_{c}": trim_ws(F.col(c).cast("string")) for c in present})
    df = df.withColumns({f"_ds_{c}": F.when(~F.col(f"_d_{c}").rlike(_ISO_HEAD), _spaced(F.col(f"_d_{c}"))) for c in present})
    parsed = {}
    for c in present:
        s = F.col(f"_d_{c}")
        parsed[c] = (
            F.when(s.isNull() | F.lower(s).isin(MISSING_WORDS), F.lit(None).cast("timestamp_ntz"))
            .when(s.rlike(_ISO_HEAD), _iso(s))
            .otherwise(_parse_spaced(F.col(f"_ds_{c}")))
        )
    return df.withColumns(parsed).drop(*[f"_d_{c}" for c in present], *[f"_ds_{c}" for c in present])


def _iso(s: Column) -> Column:
    # An instant with a zone becomes its UTC wall-clock time, independent of
    # the session time zone; text without a zone is read as written.
    zoned = F.timestamp_add("MICROSECOND", F.unix_micros(s.try_cast("timestamp")), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(s.rlike(_ZONE_TAIL), zoned).otherwise(s.try_cast("timestamp_ntz"))


def parse_booleans(c, dtype=None) -> Column:
    """Map flags to a nullable boolean.

    Numbers equal to 1 or 0 (also as text such as ``1.0``) and the tokens
    ``true t yes y on`` / ``false f no n off`` in any case are understood;
    anything else, including 2, ``1d`` and blanks, is NULL.  ``dtype`` is the
    input column's type when known, so numeric input skips the text tests.
    """
    x = _col(c)
    if isinstance(dtype, BooleanType):
        return x
    if isinstance(dtype, NumericType):
        return F.when(x == 1, F.lit(True)).when(x == 0, F.lit(False))
    t = F.lower(trim_ws(x.cast("string")))
    num = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return (
        F.when(num == 1, F.lit(True))
        .when(num == 0, F.lit(False))
        .when(t.isin(TRUE_TOKENS), F.lit(True))
        .when(t.isin(FALSE_TOKENS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def integral_to_long(c) -> Column:
    """Doubles holding whole numbers become bigint; fractions, NaN, infinities,
    out-of-range values and NULL become NULL."""
    x = _col(c)
    ok = ~F.isnan(x) & (x >= F.lit(-(2.0**63))) & (x < F.lit(2.0**63)) & ((x % 1) == 0)
    return F.when(ok, x.cast("long"))


def nan_to_null(c) -> Column:
    """Double NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_decimal_text(c) -> Column:
    """True when trimmed text is a plain decimal number (sign, digits,
    optional fraction and exponent, no thousands separators)."""
    return trim_ws(_col(c)).rlike(_DECIMAL)


__all__ = [
    "DATE_LAYOUTS",
    "FALSE_TOKENS",
    "MISSING_WORDS",
    "TIME_SUFFIXES",
    "TRUE_TOKENS",
    "integral_to_long",
    "is_decimal_text",
    "nan_to_null",
    "parse_booleans",
    "parse_dates",
]
