"""Time helpers that give the same answer whatever the session time zone is.

Event and click times are instants (``TIMESTAMP``).  Log times are UTC wall
times without a zone (``TIMESTAMP_NTZ``).  Report days are calendar days in a
report zone, UTC by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def wall_time(ts: Column, zone: str = "UTC") -> Column:
    """Wall-clock time of instant ``ts`` in ``zone`` as ``TIMESTAMP_NTZ``.

    Counted from the epoch: the session's own wall time repeats an hour when its
    clocks go back, so it cannot tell all instants apart.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / MICROS_PER_SECOND).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def day_of(ts: Column, zone: str = "UTC") -> Column:
    """Calendar date of instant ``ts`` in ``zone``."""
    if zone == "UTC":
        micros, day = F.unix_micros(ts), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
        return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))
    return F.to_date(wall_time(ts, zone))


def time_text(ts: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of instant ``ts`` in ``zone``; the fraction is dropped."""
    return F.date_format(wall_time(ts, zone), TEXT_FORMAT)


def utc_wall_to_instant(ntz: Column) -> Column:
    """Instant of a UTC wall time stored without a zone."""
    return F.concat(ntz.cast("string"), F.lit("Z")).cast("timestamp")


def parse_utc_text(text: Column) -> Column:
    """Instant of ``yyyy-MM-dd HH:mm:ss`` text read as UTC; null when the text does not fit."""
    exact = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TEXT_FORMAT + "X"))
    return F.when(exact, parsed)


def day_index(day: Column, start_day: Column) -> Column:
    """Calendar days from ``start_day`` to ``day`` plus one, so the start day is 1."""
    return F.datediff(day, start_day) + F.lit(1)


def hour_floor(ts: Column) -> Column:
    """Instant ``ts`` cut to the whole UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Number of the ``seconds``-wide slice of time that instant ``ts`` falls in."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS_PER_SECOND))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_SECOND)).cast("bigint")
