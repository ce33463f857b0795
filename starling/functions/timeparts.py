"""Column expressions for the dates and hours carried by events and archive names.

Everything here is plain Catalyst arithmetic on strings and integers, independent of the
session time zone: the day of an event is the day written in its timestamp, and hours are
counted as integers since 1970-01-01 00:00 UTC ("epoch hours"). Going through Spark's
zoned TIMESTAMP type would shift days and hours with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# created_at starting with a yyyy-MM-dd date, followed by nothing or by "T", a time, and any offset or zone text.
_DATE_PREFIX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?( ?[A-Za-z+\[-][^\r\n]*)?)?\z"
)

# A full date-time: date, "T", hh:mm:ss, optional fraction, optional Z or +hh:mm / -hh:mm offset.
_DATE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?\z"
)

# Hourly archive names: zero-padded day, unpadded hour, e.g. 2024-01-05-7.json.gz.
_ARCHIVE_NAME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})[.]json[.]gz$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(created_at: Column | str) -> Column:
    """The calendar date written in the first ten characters of ``created_at``.

    Null unless the text starts with a valid ``yyyy-MM-dd`` date followed by nothing or by
    ``T`` and a time. Offsets and zones are ignored: ``2024-01-01T23:30:00-08:00`` is
    2024-01-01. Invalid dates such as ``2024-02-30`` give null instead of failing the job.
    """
    c = _as_column(created_at)
    return F.when(c.rlike(_DATE_PREFIX), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def event_epoch_hour(created_at: Column | str) -> Column:
    """The UTC hour of a full date-time ``created_at`` as an epoch-hour number, see :func:`event_epoch_micros`."""
    minutes, _ = _utc_minutes(_as_column(created_at))
    return F.floor(minutes / 60).cast("long")


def event_epoch_micros(created_at: Column | str) -> Column:
    """The instant of a full date-time ``created_at`` in microseconds since 1970-01-01 00:00 UTC.

    A ``Z`` or missing offset reads as UTC; ``+hh:mm`` / ``-hh:mm`` offsets are honoured; further decimals
    are cut off. Null when the text is not a full, valid date-time.
    """
    c = _as_column(created_at)
    minutes, seconds = _utc_minutes(c)
    decimals = F.rpad(F.regexp_extract(F.substring(c, 20, 7), "^[.]([0-9]+)", 1), 6, "0").cast("long")
    return (minutes * 60 + seconds) * 1_000_000 + decimals


def epoch_micros_to_ntz(micros: Column | str) -> Column:
    """Microseconds since the epoch as the UTC wall-clock time (TIMESTAMP_NTZ), whatever the session time zone."""
    m = _as_column(micros)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(m / F.lit(1_000_000)).cast("decimal(18,6)"))


def _utc_minutes(c: Column) -> tuple[Column, Column]:
    """UTC minutes since the epoch of a full date-time, null for any other text, and its seconds.

    One regular expression validates the layout; the parts are then cut at their fixed positions.
    """

    def number(start: int, length: int = 2) -> Column:
        return F.substring(c, start, length).try_cast("int")

    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hh, mi, ss = number(12), number(15), number(18)
    # With the layout validated, a sign six characters from the end can only start an offset.
    sign_char = F.substring(c, -6, 1)
    offset_minutes = F.when(
        sign_char.isin("+", "-"),
        F.when(sign_char == "-", F.lit(-1)).otherwise(F.lit(1)) * (number(-5) * 60 + number(-2)),
    ).otherwise(F.lit(0))
    utc_minutes = F.unix_date(day).cast("long") * 1440 + hh * 60 + mi - offset_minutes
    valid = c.rlike(_DATE_TIME) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    return F.when(valid, utc_minutes), ss


def archive_epoch_hour(file_name: Column | str) -> Column:
    """The UTC hour an hourly archive name ``YYYY-MM-DD-H.json.gz`` denotes, as epoch hours."""
    c = _as_column(file_name)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hour = F.regexp_extract(c, _ARCHIVE_NAME, 2).try_cast("long")
    return F.when(c.rlike(_ARCHIVE_NAME) & (hour < 24), F.unix_date(day).cast("long") * 24 + hour)


def epoch_hour_start(epoch_hour: Column | str) -> Column:
    """Turn an epoch-hour number into the UTC wall-clock start of that hour (TIMESTAMP_NTZ)."""
    h = _as_column(epoch_hour)
    day = F.date_from_unix_date(F.floor(h / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.pmod(h, 24).cast("int"), F.lit(0), F.lit(0))


def ntz_epoch_minutes(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock value, rounded down."""
    t = _as_column(ts)
    day_minutes = F.unix_date(F.to_date(t)).cast("long") * 1440
    return day_minutes + F.hour(t) * 60 + F.minute(t)
