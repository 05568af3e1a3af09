"""Scalar column expressions: names, stock, dates and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
#: Each database shard numbers the rows of every table within its own block of ids.
SHARD_BLOCK = 10_000_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, exactly as stored; NULL if either part
    is NULL (``concat`` propagates NULLs, unlike ``concat_ws``)."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def left_over(stock: Column | str, sold: Column | str) -> Column:
    """Stock minus units sold; negative when more was sold than stocked."""
    return _c(stock) - _c(sold)


def day_suffix(day: Column | str) -> Column:
    """Day as ``D_M_YYYY`` without zero padding, e.g. ``8_11_2023``."""
    return F.date_format(_c(day), "d_M_yyyy")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference of two timestamps in seconds, at microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))).cast("double") / F.lit(1e6)


def day_from_text(text: Column | str) -> Column:
    """A date sent either as a day number since 1970-01-01 or as an ISO date."""
    t = F.trim(_c(text))
    return (F.when(t.rlike(r"^-?[0-9]+$"), F.date_from_unix_date(t.try_cast("int")))
            .otherwise(t.try_cast("date")))


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def email_norm(col: Column | str) -> Column:
    """E-mail compared case- and padding-insensitively; NULL when empty."""
    norm = F.lower(strip_ws(col))
    return F.when(norm != F.lit(""), norm)


def text_norm(col: Column | str) -> Column:
    """Trimmed, inner white-space runs made one space, lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(strip_ws(col), r"(?U)\s+", " "))


def shard_of(id_col: Column | str, block: int = SHARD_BLOCK) -> Column:
    """The database shard of a row: floor(id / block), in whole numbers."""
    c = _c(id_col)
    return F.call_function("div", c - F.pmod(c, F.lit(block)), F.lit(block))
