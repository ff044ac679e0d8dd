"""Date and time expressions that do not depend on the session time zone.

Timestamps are instants; the shop reports them in UTC. Deriving dates from
epoch microseconds keeps every result the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH_NTZ = _dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (23:59:59.9 stays on its day)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant as a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)),
                           F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.`` and the fraction without
    trailing zeros when the fraction is not zero."""
    return utc_wall_clock(ts).cast("string")


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), (k % 100))


def month_text(d: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    d = _col(d)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour that holds an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
