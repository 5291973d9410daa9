"""Scalar column expressions.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation, and none depends on the session time zone or on
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 URL namespace, the namespace of every keyed id.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"

EARTH_RADIUS_KM = 6371.0088



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _seconds_interval(secs: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def coord_key(c: Column | str, decimals: int = 4) -> Column:
    """Coordinate key: the coordinate times 10^decimals, rounded half away from zero.

    Two coordinates with equal keys are one place.  Integer keys survive text
    and FLOAT storage, which makes them safe join keys.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("double") * F.lit(float(10**decimals))).cast("bigint")


def kelvin_to_celsius(c: Column) -> Column:
    return c - F.lit(273.15)


def two_decimal_text(c: Column) -> Column:
    """Two decimals with thousands separators, rounded half-even on the exact binary value."""
    return F.format_number(c, 2)


def two_decimal_number(c: Column) -> Column:
    """The number that two_decimal_text shows; -0.00 becomes 0.0."""
    return F.call_function("format_number", c, F.lit("0.00")).try_cast("double") + F.lit(0.0)


def epoch_to_instant(c: Column) -> Column:
    """Epoch seconds (number or numeric text) to a TIMESTAMP instant."""
    return F.timestamp_seconds(c.try_cast("bigint"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ, whatever the session zone."""
    return _epoch_ntz() + _seconds_interval(F.unix_seconds(ts))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour holding ts."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def local_wall_clock(ts: Column, offset_seconds: Column) -> Column:
    """Wall-clock time at a fixed UTC offset, as TIMESTAMP_NTZ (session zone plays no part)."""
    return _epoch_ntz() + _seconds_interval(F.unix_seconds(ts) + offset_seconds.cast("bigint"))


def keyed_uuid(*parts: Column | str) -> Column:
    """Version-5 UUID (URL namespace) of the parts joined with '|'.

    Deterministic: the same run and place always get the same id, which makes
    appends repeatable.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    name = F.concat_ws("|", *cols)
    h = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"),
                 F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def is_blank(text: Column) -> Column:
    """Whether a text has nothing but white space, no-break and other Unicode spaces included."""
    return text.rlike(r"(?U)^\s*$")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius EARTH_RADIUS_KM."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
