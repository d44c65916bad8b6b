"""Formats of the score store and exact decimal helpers, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layouts of the score store: the stored minute, the key time (followed by
# milliseconds padded to at least two digits) and the preview time.
MINUTE_FORMAT = "yyyy-MM-dd-HH-mm"
KEY_TIME_FORMAT = "yyyyMMddHHmmss"
PREVIEW_TIME_FORMAT = "yyyy-MM-dd-HH:mm:ss"

# A plain decimal number as the store writes scores: optional sign, digits and
# an optional fraction.  Blanks, 'NaN', exponents and words are unreadable.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Exact type used to read and sum scores. The store writes two places; twelve leave room for
# finer scores from elsewhere, and 26 digits before the point for the sum of any number of posts.
_SCORE_SCALE = 12
SCORE_DECIMAL = f"decimal(38,{_SCORE_SCALE})"


def minute(ts: Column) -> Column:
    """``yyyy-MM-dd-HH-mm`` in the session time zone (UTC)."""
    return F.date_format(ts, MINUTE_FORMAT)


def key_time(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` followed by milliseconds padded to at least two digits
    (5 ms gives ``05``, 123 ms gives ``123``)."""
    millis = F.pmod(F.unix_millis(ts), F.lit(1000))
    return F.concat(F.date_format(ts, KEY_TIME_FORMAT), F.format_string("%02d", millis))


def row_key(campaign_id: Column, ts: Column) -> Column:
    """Campaign id followed directly by the key time, no separator."""
    return F.concat(campaign_id, key_time(ts))


def preview_time(ts: Column) -> Column:
    return F.date_format(ts, PREVIEW_TIME_FORMAT)


def is_decimal_text(s: Column) -> Column:
    """True when ``s`` is a plain decimal number, false otherwise (also for null)."""
    return F.coalesce(s.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(s: Column) -> Column:
    """Read a plain decimal number exactly; null when ``s`` is not one."""
    return F.when(is_decimal_text(s), s.try_cast(SCORE_DECIMAL))


def parse_double(s: Column) -> Column:
    """A stored score as a double; null when it is not a plain decimal number."""
    return F.when(is_decimal_text(s), s.try_cast("double"))


def shortest_decimal(x: Column) -> Column:
    """Write a double holding at most two decimals as the shortest decimal that
    reads back as the same double, with a digit after the point and no exponent
    (``50.0``, ``-66.67``, ``200.0``)."""
    fixed = x.cast("decimal(38,2)").cast("string")
    return F.regexp_replace(fixed, r"0$", "")


def exact_sum(x: Column) -> Column:
    """Sum of scores as an exact decimal (order-independent, unlike doubles)."""
    return F.sum(x.cast(SCORE_DECIMAL))


def round_mean(total: Column, count: Column, places: int = 2) -> Column:
    """``round(total / count, places)`` half away from zero, computed exactly.

    ``total`` is an exact decimal sum and ``count`` a row count.
    Spark's decimal division rounds to a limited scale first, which could push a
    mean lying just below a half upwards, so the quotient here is integral:
    ``floor((2|u| + d) / 2d)`` with ``u`` the unscaled total and ``d`` the count
    scaled to match, using the exact remainder.  Null when ``count`` is 0.
    """
    shift = _SCORE_SCALE - places
    unscaled = (total * F.lit(10**_SCORE_SCALE)).cast("decimal(38,0)")
    d = count.cast("decimal(38,0)") * F.lit(10**shift)
    a = F.abs(unscaled) * F.lit(2) + d
    b = d * F.lit(2)
    quotient = ((a - F.pmod(a, b)) / b).cast("long")
    signed = F.when(unscaled < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(float(10**places)))


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(x, places)
