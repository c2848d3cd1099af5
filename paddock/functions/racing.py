"""Column expressions for racing data.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed writes "no value" in text columns as this two-character marker.
NO_VALUE = "\\N"

# Start date and time as the feed writes them, and the timestamp pattern
# they are read with.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIME_TEXT = r"^\d{2}:\d{2}:\d{2}$"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# A lap or session time: minutes, a colon, two-digit seconds, a dot, three digits.
LAP_TIME_TEXT = r"^(\d+):(\d{2})\.(\d{3})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname, exactly as stored; NULL if either is NULL.

    ``concat`` is used on purpose: ``concat_ws`` would skip a NULL part.
    """
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def is_missing_text(c: str | Column) -> Column:
    """True for NULL and for the feed's no-value marker."""
    c = _col(c)
    return c.isNull() | (c == F.lit(NO_VALUE))


def start_timestamp(date: str | Column, time: str | Column, strict: bool = False) -> Column:
    """Read date and time text as one wall-clock timestamp.

    Both parts must match ``yyyy-MM-dd`` and ``HH:mm:ss`` exactly and form a
    real timestamp (hour 00-23, a real calendar day).  Anything else gives
    NULL; with ``strict`` a bad value fails the query instead.  There is no
    fallback to midnight.
    """
    date, time = _col(date), _col(time)
    text = F.concat(date, F.lit(" "), time)
    shaped = date.rlike(DATE_TEXT) & time.rlike(TIME_TEXT)
    if strict:
        return F.to_timestamp(text, TIMESTAMP_PATTERN)
    return F.when(shaped, F.try_to_timestamp(text, F.lit(TIMESTAMP_PATTERN)))


def start_is_valid(date: str | Column, time: str | Column) -> Column:
    return start_timestamp(date, time).isNotNull()


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of an ``m:ss.SSS`` time; NULL for '', the marker or other text."""
    text = _col(text)
    valid = text.rlike(LAP_TIME_TEXT)
    minutes = F.regexp_extract(text, LAP_TIME_TEXT, 1).cast("int")
    seconds = F.regexp_extract(text, LAP_TIME_TEXT, 2).cast("int")
    millis = F.regexp_extract(text, LAP_TIME_TEXT, 3).cast("int")
    return F.when(valid, minutes * 60000 + seconds * 1000 + millis).cast("int")


def position_score(position: str | Column, cutoff: int = 10) -> Column:
    """Score of a finishing place: ``cutoff + 1 - position`` (11 - position by default)."""
    return (F.lit(cutoff + 1) - _col(position)).cast("int")


def stop_number(stop: str | Column) -> Column:
    """The stop text as an integer, so '1' and '01' are the same stop."""
    return F.expr(f"try_cast({stop} AS INT)") if isinstance(stop, str) else stop.try_cast("int")


def truncate_points(points: str | Column) -> Column:
    """Points stored as an integer column, truncated toward zero (7.5 becomes 7)."""
    return _col(points).cast("int")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
