"""Column expressions shared by every operator.

Export files are hand-edited and machine-written at once, so the same
"nothing here" can arrive as a true NULL, an empty string, padding, a tab or
one of several sentinel words.  Every operator decides "missing" through the
helpers below, so the rules are written once and stay JVM-side (no UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel words that mean "no value" in the strict (warehouse) test.
STRICT_SENTINELS = ("", "null")

# Sentinel words that mean "no value" in the loose (spreadsheet) test; they
# are compared after trimming and lower-casing.
LOOSE_SENTINELS = ("", "null", "none", "nan", "na", "n/a")

METRIC_NONE = "NONE"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (tabs included) at both ends."""
    return F.btrim(col(c), F.lit(UNICODE_WHITESPACE))


def is_missing(c: Column | str) -> Column:
    """Strict test: NULL, or '' / 'null' (case-sensitive) after trimming."""
    c = col(c)
    return c.isNull() | utrim(c).isin(*STRICT_SENTINELS)


def is_missing_loose(c: Column | str) -> Column:
    """Loose test: NULL, or a sentinel word in any case after trimming."""
    c = col(c)
    return c.isNull() | F.lower(utrim(c)).isin(*LOOSE_SENTINELS)


def present(c: Column | str) -> Column:
    return ~is_missing(c)


def clean_or_null(c: Column | str) -> Column:
    """Trimmed value, or NULL when the strict test says it is missing."""
    return F.when(present(c), utrim(c))


def has_metric(progress_type: Column | str, loose: bool = False) -> Column:
    """A progress type counts as a metric unless missing or exactly NONE."""
    missing = is_missing_loose(progress_type) if loose else is_missing(progress_type)
    return ~missing & (utrim(progress_type) != F.lit(METRIC_NONE))


def norm_key(c: Column | str) -> Column:
    """Join key for display names: trimmed and lower-cased, no normalisation."""
    return F.lower(utrim(c))


def cut(c: Column | str, width: int, keep: int | None = None) -> Column:
    """Cut text longer than ``width`` to ``keep`` characters plus '...'."""
    c = col(c)
    keep = width if keep is None else keep
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)


def pad_right(c: Column | str, width: int) -> Column:
    """Left-justify to ``width`` without ever cutting a longer value."""
    c = col(c)
    return F.rpad(c, F.greatest(F.lit(width), F.length(c)), " ")


def percentage(part: Column | str, whole: Column | str) -> Column:
    """round(100 * part / whole, 1), halves away from zero; NULL on zero."""
    return F.round(F.try_divide(col(part).cast("double") * 100.0, col(whole).cast("double")), 1)


def percentage_or_zero(part: Column | str, whole: Column | str) -> Column:
    return F.coalesce(percentage(part, whole), F.lit(0.0))


def unrounded_percentage(part: Column | str, whole: Column | str) -> Column:
    return F.coalesce(
        F.try_divide(col(part).cast("double") * 100.0, col(whole).cast("double")), F.lit(0.0)
    )


def percentage_text(value: Column | str) -> Column:
    """A percentage as text with exactly one decimal and a '%' sign."""
    return F.when(col(value).isNotNull(), F.concat(F.format_string("%.1f", col(value)), F.lit("%")))


def checkmark(flag: Column | str) -> Column:
    return F.when(col(flag), F.lit("✅")).otherwise(F.lit("❌"))


def split_list(c: Column | str) -> Column:
    """Decode a ';'-joined list; a missing value is the empty list."""
    c = col(c)
    return F.when(is_missing(c), F.array().cast("array<string>")).otherwise(F.split(c, ";"))


def parse_stamp(c: Column | str) -> Column:
    """Run stamp yyyyMMddHHmm to a zone-less timestamp; NULL when invalid.

    Built from the digits rather than a zoned parser, so the session time
    zone can never shift a wall-clock time.
    """
    c = col(c)
    iso = F.concat(
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
        F.substring(c, 7, 2), F.lit("T"), F.substring(c, 9, 2), F.lit(":"),
        F.substring(c, 11, 2), F.lit(":00"),
    )
    return F.when(c.rlike(r"^[0-9]{12}$"), iso.try_cast("timestamp_ntz"))


def read_day(trimmed: Column) -> Column:
    """``parse_day`` of a value that is present and trimmed already."""
    return F.try_to_date(trimmed, "yyyy-M-d")


def parse_day(c: Column | str) -> Column:
    """A yyyy-M-d date (one- or two-digit month and day); NULL when missing or invalid."""
    return F.when(present(c), read_day(utrim(c)))


# A trailing optional fraction followed by a zone designator (Z or +hh:mm).
FRACTION_AND_ZONE = r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def read_creation_time(trimmed: Column) -> Column:
    """``parse_creation_time`` of a value that is present and trimmed already."""
    return F.regexp_replace(trimmed, FRACTION_AND_ZONE, "").try_cast("timestamp_ntz")


def parse_creation_time(c: Column | str) -> Column:
    """ISO date-time with the zone (and a fraction before it) cut off, not converted."""
    return F.when(present(c), read_creation_time(utrim(c)))
