"""Declared schemas of the raw feeds, the staging tables and the history table."""

RAW_COLUMNS = [
    "run_id", "attempt", "location_id", "request_lat", "request_lon",
    "fetched_at", "status", "body", "error",
]

RAW_DDL = (
    "run_id BIGINT, attempt INT, location_id BIGINT, request_lat DOUBLE, "
    "request_lon DOUBLE, fetched_at TIMESTAMP, status INT, body STRING, error STRING"
)

LOCATIONS_DDL = (
    "location_id BIGINT, name STRING, country STRING, lat DOUBLE, lon DOUBLE, timezone INT, "
    "added_at TIMESTAMP, active BOOLEAN"
)

LANDING_DDL = "feed STRING, " + RAW_DDL

REJECT_DDL = RAW_DDL + ", reason STRING"

# Quarantine tables: one row for each rule that a registry row or a staged value breaks.
REGISTRY_VIOLATION_DDL = "location_id BIGINT, rule STRING"
VALUE_VIOLATION_DDL = "feed STRING, run_id BIGINT, lat_key BIGINT, lon_key BIGINT, rule STRING, value DOUBLE"

# Counts and quantile sketches of dust, one row for each site, day and measure.
DUST_SUMMARY_DDL = "lat_key BIGINT, lon_key BIGINT, day DATE, measure STRING, n BIGINT, sketch BINARY"

# Staging table of weather observations, in stored column order and types.
METEO_DDL = (
    "id STRING, id_meteo STRING, lon DOUBLE, lat DOUBLE, main STRING, description STRING, "
    "icon STRING, base STRING, temp FLOAT, feels_like FLOAT, temp_max FLOAT, temp_min FLOAT, "
    "pressure STRING, humidity INT, sea_level FLOAT, grnd_level FLOAT, visibility INT, "
    "speed FLOAT, deg STRING, `all` INT, dt TIMESTAMP, country STRING, sunrise TIMESTAMP, "
    "sunset TIMESTAMP, timezone INT, name STRING, cod INT, run_id BIGINT"
)

# Staging table of air-pollution readings.
POLLUTION_DDL = (
    "id STRING, lon DOUBLE, lat DOUBLE, aqi FLOAT, co FLOAT, `no` FLOAT, no2 FLOAT, o3 FLOAT, "
    "so2 FLOAT, pm2_5 FLOAT, pm10 FLOAT, nh3 FLOAT, dt TIMESTAMP, run_id BIGINT"
)

# History table: one joined row per run and site.
HISTORY_DDL = (
    "id STRING, lon DOUBLE, lat DOUBLE, main STRING, description STRING, base STRING, "
    "temp FLOAT, feels_like FLOAT, temp_max FLOAT, temp_min FLOAT, pressure STRING, "
    "humidity INT, sea_level FLOAT, grnd_level FLOAT, visibility INT, speed FLOAT, "
    "deg STRING, dt_meteo TIMESTAMP, country STRING, sunrise TIMESTAMP, sunset TIMESTAMP, "
    "timezone INT, name STRING, aqi FLOAT, co FLOAT, `no` FLOAT, no2 FLOAT, o3 FLOAT, "
    "so2 FLOAT, pm2_5 FLOAT, pm10 FLOAT, nh3 FLOAT, dt_pollution TIMESTAMP, run_id BIGINT"
)


def columns_of(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    out = []
    depth = 0
    current = ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(current)
            current = ""
        else:
            current += ch
    out.append(current)
    return [part.strip().split(" ")[0].strip("`") for part in out if part.strip()]


METEO_COLUMNS = columns_of(METEO_DDL)
POLLUTION_COLUMNS = columns_of(POLLUTION_DDL)
HISTORY_COLUMNS = columns_of(HISTORY_DDL)

# Leaf fields of a flattened weather answer and the JSON value each accepts:
# "number" (whole or fractional), "whole" (integer literal) or "text"
# (string or number; a number is kept as its JSON text).
WEATHER_FIELDS = {
    "lon": "number", "lat": "number", "id_meteo": "text", "main": "text",
    "description": "text", "icon": "text", "base": "text", "temp": "number",
    "feels_like": "number", "temp_min": "number", "temp_max": "number",
    "pressure": "text", "humidity": "whole", "sea_level": "whole",
    "grnd_level": "whole", "visibility": "whole", "speed": "number", "deg": "text",
    "all": "whole", "dt": "text", "country": "text", "sunrise": "text",
    "sunset": "text", "timezone": "whole", "name": "text", "cod": "whole",
}

# Leaf fields of a flattened air-pollution answer.
POLLUTION_FIELDS = {
    "lat": "number", "lon": "number", "aqi": "number", "co": "number",
    "no": "number", "no2": "number", "o3": "number", "so2": "number",
    "pm2_5": "number", "pm10": "number", "nh3": "number", "dt": "whole",
}

# Concentrations that staging rounds to two decimals; aqi and nh3 stay as given.
ROUNDED_MEASURES = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10"]
