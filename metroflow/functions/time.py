"""Column expressions for clock and calendar arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation. Timestamps are wall
clock values under a UTC session (see ``metroflow.session.use_wall_clock``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_valid(date: Column, time: Column) -> Column:
    """Whether ``yyyyMMdd`` and ``HHmmss`` (or ``HHmm``) text name a real instant, from year 1 on."""
    return compact_timestamp(date, time).isNotNull()


def compact_timestamp(date: Column, time: Column) -> Column:
    """Timestamp from ``yyyyMMdd`` and ``HHmmss`` text; ``HHmm`` takes seconds 00. Any other form, or an impossible
    date or time, gives null. The cast checks the ranges; a long list of checks in Spark's own expressions makes
    generated methods that are too large for the JVM to compile."""
    six = F.when(F.length(time) == 6, time).when(F.length(time) == 4, F.concat(time, F.lit("00")))
    digits = date.rlike(r"^[0-9]{8}$") & six.rlike(r"^[0-9]{6}$") & ~date.startswith("0000")
    text = F.concat(
        F.substring(date, 1, 4), F.lit("-"), F.substring(date, 5, 2), F.lit("-"), F.substring(date, 7, 2), F.lit(" "),
        F.substring(six, 1, 2), F.lit(":"), F.substring(six, 3, 2), F.lit(":"), F.substring(six, 5, 2),
    )
    return F.when(digits, text.try_cast("timestamp"))


def text_timestamp(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text with ``pattern``; unparseable values give null."""
    return F.try_to_timestamp(text, F.lit(pattern))


def strict_text_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` exactly, else null."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), text_timestamp(text)
    )


def floor_time(ts: Column, minutes: int) -> Column:
    """Floor to a multiple of ``minutes`` counted from 1970-01-01 00:00."""
    width = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / width) * width)


def round_time(ts: Column, minutes: int) -> Column:
    """Round to the nearest multiple of ``minutes``; exactly halfway rounds up."""
    width = minutes * 60
    return F.timestamp_seconds(F.floor((F.unix_seconds(ts) + width // 2) / width) * width)


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts) + seconds)


def bucket_of(ts: Column, minutes: int) -> tuple[Column, Column]:
    """Half-open bucket ``[start, start + width)`` holding ``ts``."""
    start = floor_time(ts, minutes)
    return start, add_seconds(start, minutes * 60)


def week_period(ts: Column) -> Column:
    """Storage period of a timestamp: year - 2000, month and day-of-month div 7, joined by underscores."""
    return F.concat_ws(
        "_",
        (F.year(ts) - 2000).cast("string"),
        F.month(ts).cast("string"),
        F.floor(F.dayofmonth(ts) / 7).cast("string"),
    )


def clock_seconds(text: Column) -> Column:
    """Seconds of day from ``H.MM.SS`` (hour not padded); null unless the text is three dot-separated digit
    groups."""
    parts = F.split(text, r"\.")
    valid = text.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+$")
    seconds = (
        F.element_at(parts, 1).try_cast("int") * 3600
        + F.element_at(parts, 2).try_cast("int") * 60
        + F.element_at(parts, 3).try_cast("int")
    )
    return F.when(valid, seconds)


def second_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(86400))
