"""DuckDB reference queries that independently verify the final state of the streaming jobs."""

from foldwise.plans.trips.sql import (
    DISTANCE,
    ERROR_COLUMNS,
    PSI_CTES,
    WITH_RESIDUALS,
    WITH_TRIPS,
)

STREAM_TRIP_HISTORY_STATE = f"""{WITH_TRIPS}, grouped AS (
    SELECT unnest(['vendor', 'hour_slot', 'dayofweek']) AS dimension,
        unnest([vendor_id, hour_slot, dayofweek]) AS group_value, trip_duration, speed_proxy
    FROM used
)
SELECT dimension, group_value, count(*) AS n, avg(trip_duration) AS mean_duration,
    coalesce(stddev_samp(trip_duration), 0) AS std_duration, avg(speed_proxy) AS mean_speed
FROM grouped WHERE group_value IS NOT NULL GROUP BY ALL
"""

STREAM_ERROR_MONITOR = f"""{WITH_RESIDUALS}
SELECT model, pickup_datetime::DATE AS pickup_date, {ERROR_COLUMNS}, round(mae, 6) > 300 AS alert
FROM pairs GROUP BY model, pickup_date
"""

STREAM_FEATURE_DRIFT = f"""
WITH baseline AS (
    SELECT DISTINCT id, 'distance' AS feature, {DISTANCE} AS value
    FROM trips WHERE value IS NOT NULL
), later AS (
    SELECT DISTINCT id, 'distance' AS feature, pickup_datetime::DATE AS period, {DISTANCE} AS value
    FROM new_trips WHERE value IS NOT NULL
), {PSI_CTES}
SELECT period AS pickup_date, n, psi, alert FROM stability
"""

STREAM_NOTICE_UPSERT = """
SELECT series_id, valid_from, notice_id, known_at, price, promotion, weather
FROM sales_notices
QUALIFY row_number() OVER (
    PARTITION BY series_id, valid_from ORDER BY known_at DESC, notice_id DESC
) = 1
"""
