"""Scalar column expressions.

All of these stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What may follow the seconds of an ISO-8601 instant: a fraction, then 'Z', a numeric offset, or nothing (meaning UTC).
AFTER_SECONDS = r"\A(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"

_TWO_63 = float(2**63)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null for anything that is not a valid instant.

    Text without a zone is read as UTC whatever the session time zone is.
    Impossible dates (30 February, hour 25) give null rather than an error.
    """
    # Shape checks on fixed positions are far cheaper than a regular
    # expression, which only the short end needs; the parser itself rejects bad digits and impossible dates.
    # The usual form, with a fraction and a 'Z', needs few of them: a four-digit year and a point in the 20th place leave two
    # digits for every other part, and the parser takes nothing but digits between that point and a digit before the 'Z'.
    usual = (F.octet_length(text).between(22, 30) & text.endswith("Z") & (F.substring(text, 5, 1) == "-")
             & (F.substring(text, 20, 1) == ".") & F.substring(text, -2, 1).between("0", "9"))
    shaped = usual | ((F.length(text) >= 19) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
              & F.substring(text, 11, 1).isin("T", " ") & (F.substring(text, 14, 1) == ":")
              & (F.substring(text, 17, 1) == ":") & F.substring(text, 20, 40).rlike(AFTER_SECONDS))
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(shaped, F.try_to_timestamp(F.when(zoned, text).otherwise(F.concat(text, F.lit("Z")))))


def exact_long(raw: Column) -> Column:
    """A double id to the 64-bit integer it equals, never saturated.

    Null, NaN and values outside [-2^63, 2^63) give null. A plain cast would
    clamp 2^63 and above to the largest long and silently merge distinct ids.
    """
    in_range = (raw >= F.lit(-_TWO_63)) & (raw < F.lit(_TWO_63)) & ~F.isnan(raw)
    return F.when(in_range, raw.try_cast("long"))


def normalize_text(c: Column) -> Column:
    """Trim spaces, turn each inner space into '_', lower-case.

    Only U+0020 is touched: ' Load  Cell ' becomes 'load__cell' and tabs stay.
    Idempotent.
    """
    return F.lower(F.replace(F.trim(c), F.lit(" "), F.lit("_")))


def norm3(a: Column, b: Column, c: Column) -> Column:
    """Euclidean length of a 3-vector; null if any component is null."""
    return F.sqrt(a * a + b * b + c * c)


def interval_from_micros(us: Column) -> Column:
    """A whole number of microseconds as an ``interval day to second``."""
    secs = (us / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp (time-zone independent)."""
    return F.unix_micros(ts)


def bin_start_micros(us: Column, width_us: int) -> Column:
    """Start of the epoch-aligned half-open bin [start, start + width) holding ``us``."""
    return us - F.pmod(us, F.lit(width_us).cast("long"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def is_finite(c: Column) -> Column:
    """Whether a number is there and neither NaN nor infinite; never null."""
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))
