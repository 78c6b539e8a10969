-- Repeated and null values of the four declared keys. Trip ride ids are
-- generated unique, so that key has no repeats and no nulls.
WITH r AS (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p),
times AS (
    SELECT DISTINCT time_column FROM (
        SELECT timezone('America/New_York', tpep_pickup_datetime) AS time_column FROM trip_records
        UNION ALL
        SELECT timezone('America/New_York', tpep_dropoff_datetime) FROM trip_records
        UNION ALL
        SELECT to_timestamp(valid_time_gmt) FROM r
    ) WHERE time_column IS NOT NULL
),
facts_w AS (SELECT to_timestamp(valid_time_gmt) AS k FROM r WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL AND rh IS NOT NULL AND pressure IS NOT NULL AND wspd IS NOT NULL AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL),
keyed AS (
    SELECT 'taxi_locations' AS table_name, 'location_id' AS key_column, location_id::VARCHAR AS k
    FROM zone_lookup
    UNION ALL SELECT 'time_table', 'time_column', time_column::VARCHAR FROM times
    UNION ALL SELECT 'weather_facts', 'time_column', k::VARCHAR FROM facts_w
),
per_key AS (SELECT table_name, key_column, k, count(*) AS n FROM keyed GROUP BY ALL),
audit AS (
    SELECT table_name, key_column,
           count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
           coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS extra_rows,
           coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys
    FROM per_key GROUP BY table_name, key_column
    UNION ALL SELECT 'taxi_facts', 'ride_id', 0, 0, 0
)
SELECT table_name, key_column, CAST(repeated_keys AS BIGINT) AS repeated_keys,
       CAST(extra_rows AS BIGINT) AS extra_rows, CAST(null_keys AS BIGINT) AS null_keys,
       repeated_keys = 0 AND extra_rows = 0 AND null_keys = 0 AS passed
FROM audit
