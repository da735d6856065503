"""DuckDB reference SQL for independently validating the trip query results."""

DISTANCE = """2 * 6371 * asin(sqrt(
    pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)))"""

DERIVED_COLUMNS = f"""
    {DISTANCE} AS distance_km,
    hour(pickup_datetime)::INT AS hour,
    (isodow(pickup_datetime) - 1)::INT AS dayofweek,
    month(pickup_datetime)::INT AS month,
    (isodow(pickup_datetime) >= 6)::INT AS is_weekend,
    (hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour,
    (store_and_fwd_flag IS NOT DISTINCT FROM 'Y')::INT AS store_flag,
    distance_km * hour(pickup_datetime) AS dist_x_hour,
    (hour(pickup_datetime) // 3)::INT AS hour_slot"""

BASE_COLUMNS = """vendor_id, passenger_count, distance_km, hour, dayofweek, month,
    is_weekend, is_rush_hour, store_flag, dist_x_hour"""
RECENT_COLUMNS = (
    "global_lag1, global_lag2, global_roll3_mean, global_roll5_std, global_roll10_mean"
)
GROUP_COLUMNS = (
    "vendor_expand_mean, vendor_expand_std, hour_slot_mean, dow_mean, vendor_speed_mean"
)

# CTEs: all rows with features, deduplicated non-outliers, and their chronological order and split.
WITH_TRIPS = f"""
WITH featured AS (
    SELECT *, {DERIVED_COLUMNS}, distance_km / nullif(trip_duration, 0) AS speed_proxy FROM trips
), used AS (
    SELECT DISTINCT * FROM featured WHERE trip_duration BETWEEN 60 AND 7200
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY pickup_datetime, id) - 1 AS seq,
        CASE WHEN seq < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'val' END AS split
    FROM used
)"""

# Requires a preceding `fill` CTE with the mean duration and speed for imputing missing history.
HISTORY = """
history AS (
    SELECT ordered.*,
        coalesce(lag(trip_duration, 1) OVER everything, gm) AS global_lag1,
        coalesce(lag(trip_duration, 2) OVER everything, gm) AS global_lag2,
        coalesce(avg(trip_duration) OVER last3, gm) AS global_roll3_mean,
        coalesce(stddev_samp(trip_duration) OVER last5, 0) AS global_roll5_std,
        CASE WHEN seq >= 3 THEN avg(trip_duration) OVER last10 ELSE gm END AS global_roll10_mean,
        coalesce(avg(own_duration) OVER vendor, gm) AS vendor_expand_mean,
        coalesce(stddev_samp(own_duration) OVER vendor, 0) AS vendor_expand_std,
        coalesce(avg(trip_duration) OVER slot, gm) AS hour_slot_mean,
        coalesce(avg(trip_duration) OVER same_day, gm) AS dow_mean,
        coalesce(avg(own_speed) OVER vendor, speed) AS vendor_speed_mean
    FROM (
        SELECT *,
            CASE WHEN vendor_id IS NOT NULL THEN trip_duration END AS own_duration,
            CASE WHEN vendor_id IS NOT NULL THEN speed_proxy END AS own_speed,
            (SELECT gm FROM fill) AS gm, (SELECT speed FROM fill) AS speed
        FROM ordered
    ) ordered
    WINDOW everything AS (ORDER BY seq),
        last3 AS (ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        last5 AS (ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        last10 AS (ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
        vendor AS (
            PARTITION BY vendor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        slot AS (
            PARTITION BY hour_slot ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        same_day AS (
            PARTITION BY dayofweek ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""
MEANS = "SELECT avg(trip_duration) AS gm, avg(speed_proxy) AS speed FROM ordered"
WITH_HISTORY = f"{WITH_TRIPS}, fill AS ({MEANS}), {HISTORY}"

WITH_RESIDUALS = f"""{WITH_TRIPS}, pairs AS (
    SELECT *, trip_duration - estimate AS residual
    FROM (SELECT DISTINCT * FROM trip_estimates WHERE estimate IS NOT NULL) JOIN used USING (id)
)"""
ERROR_COLUMNS = (
    "count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse"
)

# Requires preceding CTEs baseline(feature, value) and later(feature, period, value).
PSI_CTES = """
edges AS (
    SELECT feature, [sorted[(j * len(sorted) + 9) // 10] FOR j IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM baseline GROUP BY ALL)
), expected AS (
    SELECT feature, count(*) AS m, histogram(len([e FOR e IN edges IF e < value])) AS was
    FROM baseline JOIN edges USING (feature) GROUP BY ALL
), actual AS (
    SELECT feature, period, count(*) AS n, histogram(len([e FOR e IN edges IF e < value])) AS seen
    FROM later JOIN edges USING (feature) GROUP BY ALL
), shares AS (
    SELECT feature, period, n,
        greatest(coalesce(seen[bin], 0) / n, 1e-6) AS a,
        greatest(coalesce(was[bin], 0) / m, 1e-6) AS e
    FROM (SELECT *, unnest(range(10)) AS bin FROM actual JOIN expected USING (feature))
), stability AS (
    SELECT feature, period, n, sum((a - e) * ln(a / e)) AS psi, psi > 0.2 AS alert
    FROM shares GROUP BY feature, period, n
)"""

TRIP_TABLE_PROFILE = """
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM trips)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, ordinal_position::INT AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
    (SELECT count(*) FROM trips) AS row_count, null_count,
    sum(null_count) OVER ()::BIGINT AS total_nulls
FROM information_schema.columns JOIN nulls USING (column_name)
WHERE table_name = 'trips'
"""

# An all-null row keeps every measure in the output for empty input without affecting statistics.
UNION_NULL_ROW = "UNION ALL BY NAME SELECT NULL AS id"
PLAUSIBLE_ROWS = (
    f"(FROM featured WHERE trip_duration BETWEEN 60 AND 7200 {UNION_NULL_ROW})"
)

TRIP_DESCRIBE = f"""{WITH_TRIPS}, measures AS (
    SELECT 'trip_duration' AS measure, trip_duration::DOUBLE AS value
    FROM (FROM trips {UNION_NULL_ROW})
    UNION ALL
    SELECT unnest(['distance_km', 'hour', 'dayofweek', 'is_weekend', 'is_rush_hour']),
        unnest([distance_km, hour, dayofweek, is_weekend, is_rush_hour])
    FROM {PLAUSIBLE_ROWS}
)
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM measures GROUP BY measure
"""

TRIP_DURATION_MEANS = """
SELECT dimension, group_value, count(trip_duration) AS n, avg(trip_duration) AS mean_duration
FROM (
    SELECT 'vendor' AS dimension, vendor_id AS group_value, trip_duration FROM trips
    UNION ALL SELECT 'hour', hour(pickup_datetime), trip_duration FROM trips
)
WHERE group_value IS NOT NULL GROUP BY ALL
"""

TRIP_DURATION_HISTOGRAM = """
WITH clipped AS (
    SELECT least(greatest(trip_duration, 0), 5000)::DOUBLE AS v
    FROM trips WHERE trip_duration IS NOT NULL
), ranged AS (
    SELECT v, (min(v) OVER () = max(v) OVER ())::INT / 2 AS margin,
        min(v) OVER () - margin AS lo, max(v) OVER () + margin AS hi
    FROM clipped
), counted AS (
    SELECT lo, hi, histogram(least(floor(50 * (v - lo) / (hi - lo)), 49)::INT) AS sizes
    FROM ranged GROUP BY ALL
)
SELECT bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
    coalesce(sizes[bin], 0)::BIGINT AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM counted)
"""

TRIP_OUTLIER_AUDIT = """
SELECT count(*) AS rows_before, count(kept) AS rows_after, rows_before - rows_after AS removed,
    count(*) FILTER (trip_duration < 60) AS too_short,
    count(*) FILTER (trip_duration > 7200) AS too_long,
    count(*) FILTER (trip_duration IS NULL) AS no_duration,
    100 * removed / nullif(rows_before, 0) AS removed_pct,
    min(kept) AS min_kept, max(kept) AS max_kept
FROM (SELECT *, CASE WHEN trip_duration BETWEEN 60 AND 7200 THEN trip_duration END kept FROM trips)
"""

TRIP_CORRELATION_MATRIX = f"""{WITH_TRIPS}, long AS (
    SELECT row_id, unnest(range(10)) AS place,
        unnest(['vendor_id', 'passenger_count', 'distance_km', 'hour', 'dayofweek', 'month',
            'is_weekend', 'is_rush_hour', 'store_flag', 'trip_duration']) AS feature,
        unnest([vendor_id, passenger_count, distance_km, hour, dayofweek, month,
            is_weekend, is_rush_hour, store_flag, trip_duration]) AS value
    FROM (SELECT *, row_number() OVER (ORDER BY id) AS row_id FROM {PLAUSIBLE_ROWS})
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS r
FROM long a JOIN long b ON a.row_id = b.row_id AND a.place > b.place GROUP BY ALL
"""

TRIP_CHRONOLOGICAL_SPLIT = (
    f"{WITH_TRIPS} SELECT id, pickup_datetime, seq, split FROM ordered"
)

TRIP_SPLIT_SUMMARY = f"""{WITH_TRIPS}
SELECT split, count(*) AS n, min(pickup_datetime)::DATE AS first_date,
    max(pickup_datetime)::DATE AS last_date
FROM ordered GROUP BY split
"""

TRIP_FEATURE_DRIFT = f"""{WITH_TRIPS}, long AS (
    SELECT date_trunc('week', pickup_datetime)::DATE AS period,
        unnest(['distance_km', 'hour', 'passenger_count']) AS feature,
        unnest([distance_km, hour, passenger_count]) AS value
    FROM (SELECT DISTINCT * FROM featured)
), baseline AS (
    SELECT * FROM long WHERE value IS NOT NULL AND period < (SELECT min(period) + 56 FROM long)
), later AS (
    SELECT * FROM long WHERE value IS NOT NULL AND period >= (SELECT min(period) + 56 FROM long)
), {PSI_CTES}
SELECT feature, period AS week_start, n, psi, alert FROM stability
"""

TRIP_ERROR_DRIFT = f"""{WITH_RESIDUALS}, weekly AS (
    SELECT model, residual, date_trunc('week', pickup_datetime)::DATE AS week_start,
        week_start < min(week_start) OVER (PARTITION BY model) + 56 AS early
    FROM pairs
), baseline AS (
    SELECT model, avg(abs(residual)) AS baseline_mae FROM weekly WHERE early GROUP BY ALL
)
SELECT model, week_start, {ERROR_COLUMNS}, baseline_mae,
    NOT early AND mae > 1.25 * baseline_mae AS alert
FROM weekly JOIN baseline USING (model) GROUP BY model, week_start, early, baseline_mae
"""

TRIP_BASE_FEATURES = (
    f"{WITH_TRIPS} SELECT id, {BASE_COLUMNS}, hour_slot, speed_proxy FROM featured"
)

TRIP_RECENT_HISTORY = f"{WITH_HISTORY} SELECT id, {RECENT_COLUMNS} FROM history"

TRIP_GROUP_HISTORY = f"{WITH_HISTORY} SELECT id, {GROUP_COLUMNS} FROM history"

TRIP_FEATURE_TABLE = f"""{WITH_TRIPS}, fill AS ({MEANS} WHERE split = 'train'), {HISTORY}
SELECT id, split, {BASE_COLUMNS}, {RECENT_COLUMNS}, {GROUP_COLUMNS}, trip_duration FROM history
"""

TRIP_HISTORY_CORRELATION = f"""{WITH_HISTORY}, correlated AS (
    SELECT feature, nullif(corr(value, trip_duration), 'NaN') AS r
    FROM (FROM history {UNION_NULL_ROW})
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({RECENT_COLUMNS}, {GROUP_COLUMNS}))
    GROUP BY feature
)
SELECT feature, r, coalesce(abs(r) > 0.04, false) AS useful,
    row_number() OVER (ORDER BY abs(r) NULLS FIRST, feature)::INT AS place
FROM correlated
"""

TRIP_UNLABELLED_FEATURES = f"""{WITH_TRIPS}, arriving AS (
    SELECT *, {DERIVED_COLUMNS},
        (SELECT coalesce(avg(trip_duration), 800) FROM ordered WHERE split = 'train') AS gm
    FROM new_trips
)
SELECT id, {BASE_COLUMNS}, gm AS global_lag1, gm AS global_lag2, gm AS global_roll3_mean,
    0::DOUBLE AS global_roll5_std, gm AS global_roll10_mean, gm AS vendor_expand_mean,
    0::DOUBLE AS vendor_expand_std, gm AS hour_slot_mean, gm AS dow_mean,
    distance_km / gm AS vendor_speed_mean
FROM arriving
"""

TRIP_HISTORY_LEAK_AUDIT = f"""{WITH_TRIPS}, recent AS (
    SELECT seq, pickup_datetime,
        list_reverse(list(pickup_datetime + to_seconds(trip_duration)) OVER last10) AS ends
    FROM ordered WINDOW last10 AS (ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
), long AS (
    SELECT seq, pickup_datetime, unnest(string_split('{RECENT_COLUMNS}', ', ')) AS feature,
        unnest([ends[1:1], ends[2:2], ends[1:3], ends[1:5], ends]) AS used_ends,
        unnest([1, 2, 1, 2, 3]) AS needed
    FROM recent
)
SELECT feature, count(*) FILTER (seq >= needed) AS n,
    count(*) FILTER (seq >= needed AND list_max(used_ends) >= pickup_datetime) AS leaked,
    leaked / nullif(n, 0) AS leaked_share
FROM long GROUP BY feature
"""

TRIP_COMPLETED_HISTORY = f"""{WITH_TRIPS}, finished AS (
    SELECT vendor_id, pickup_datetime + to_seconds(trip_duration) AS ended_at,
        count(*) AS trips, sum(trip_duration) AS seconds,
        arg_max(trip_duration, id) AS last_duration
    FROM used WHERE vendor_id IS NOT NULL GROUP BY ALL
), known AS (
    SELECT vendor_id, ended_at, last_duration,
        sum(trips) OVER so_far AS n, sum(seconds) OVER so_far / n AS known_mean
    FROM finished WINDOW so_far AS (PARTITION BY vendor_id ORDER BY ended_at)
)
SELECT id, coalesce(n, 0)::BIGINT AS n_known, known_mean, last_duration
FROM used ASOF LEFT JOIN known
    ON used.vendor_id = known.vendor_id AND used.pickup_datetime > known.ended_at
"""

TRIP_STANDARD_SCALE = f"""{WITH_TRIPS}, plain AS (SELECT id, split, {BASE_COLUMNS} FROM ordered)
SELECT id, split,
    (COLUMNS(* EXCLUDE (id, split))
        - avg(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER ())
    / coalesce(
        nullif(stddev_pop(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER (), 0), 1
    ) AS "\\0"
FROM plain
"""

TRIP_BEARING = """
SELECT id, (degrees(atan2(sin(d) * cos(b), cos(a) * sin(b) - sin(a) * cos(b) * cos(d))) + 360) % 360
    AS bearing
FROM (
    SELECT id, radians(pickup_latitude) AS a, radians(dropoff_latitude) AS b,
        radians(dropoff_longitude - pickup_longitude) AS d
    FROM trips
)
"""

TRIP_MODEL_LEADERBOARD = f"""{WITH_RESIDUALS}, errors AS (
    SELECT model, {ERROR_COLUMNS}, 1 - rmse * rmse / nullif(var_pop(trip_duration), 0) AS r2
    FROM pairs GROUP BY model
)
SELECT *, round_even(mae / 60, 1) AS mae_min, round_even(rmse / 60, 1) AS rmse_min,
    row_number() OVER (ORDER BY rmse, model)::INT AS place
FROM errors
"""

TRIP_RESIDUAL_HISTOGRAM = f"""{WITH_RESIDUALS}, ranges AS (
    SELECT model, (min(residual) = max(residual))::INT / 2 AS margin,
        min(residual) - margin AS lo, max(residual) + margin AS hi,
        median(residual) AS median_residual
    FROM pairs GROUP BY model
), counted AS (
    SELECT model, least(floor(40 * (residual - lo) / (hi - lo)), 39) AS bin, count(*) AS n
    FROM pairs JOIN ranges USING (model) GROUP BY ALL
)
SELECT model, grid.bin, lo + grid.bin * (hi - lo) / 40 AS bin_start, coalesce(n, 0) AS n,
    median_residual
FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges) grid LEFT JOIN counted USING (model, bin)
"""

TRIP_RESIDUALS_BY_DISTANCE = f"""{WITH_RESIDUALS}
SELECT model, floor(distance_km)::INT AS km, count(*) AS n, avg(trip_duration) AS mean_actual,
    avg(estimate) AS mean_estimate, avg(residual) AS mean_residual, avg(abs(residual)) AS mae
FROM pairs WHERE distance_km IS NOT NULL GROUP BY ALL
"""

TRIP_PREDICTION_EXPORT = """
SELECT id, row_number() OVER (ORDER BY pickup_datetime, id) - 1 AS seq,
    floor(greatest(estimate, 0))::BIGINT AS trip_duration_predicted, trip_duration
FROM (SELECT DISTINCT * FROM trips) JOIN (SELECT DISTINCT * FROM trip_estimates) USING (id)
WHERE model = 'router' AND estimate IS NOT NULL
"""

TRIP_HISTORY_LATE_MERGE = f"""{WITH_TRIPS}, loads AS (
    SELECT 'final' AS load, * FROM used UNION ALL SELECT 'first', * FROM used WHERE store_flag = 0
), lagged AS (
    SELECT load, id, struct_pack(
        global_lag1 := lag(trip_duration, 1) OVER in_order,
        global_lag2 := lag(trip_duration, 2) OVER in_order,
        global_roll10_mean :=
            CASE WHEN count(*) OVER last10 >= 3 THEN avg(trip_duration) OVER last10 END
    ) AS features
    FROM loads
    WINDOW in_order AS (PARTITION BY load ORDER BY pickup_datetime, id),
        last10 AS (in_order ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT id, unnest(now.features),
    CASE WHEN was.load IS NULL THEN 'inserted'
        WHEN now.features IS DISTINCT FROM was.features THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM (FROM lagged WHERE load = 'final') now
LEFT JOIN (FROM lagged WHERE load = 'first') was USING (id)
"""
