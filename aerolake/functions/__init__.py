"""Column expressions shared by the jobs: keys, units, ids, JSON flattening."""

from aerolake.functions.columns import (
    coord_key,
    epoch_to_instant,
    haversine_km,
    keyed_uuid,
    kelvin_to_celsius,
    local_wall_clock,
    two_decimal_number,
    two_decimal_text,
    utc_date,
    utc_month,
)

__all__ = [
    "coord_key",
    "epoch_to_instant",
    "haversine_km",
    "keyed_uuid",
    "kelvin_to_celsius",
    "local_wall_clock",
    "two_decimal_number",
    "two_decimal_text",
    "utc_date",
    "utc_month",
]
