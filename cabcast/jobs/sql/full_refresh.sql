-- Row counts of the six tables a refresh writes.
WITH r AS (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p),
times AS (
    SELECT DISTINCT time_column FROM (
        SELECT timezone('America/New_York', tpep_pickup_datetime) AS time_column FROM trip_records
        UNION ALL
        SELECT timezone('America/New_York', tpep_dropoff_datetime) FROM trip_records
        UNION ALL
        SELECT to_timestamp(valid_time_gmt) FROM r
    ) WHERE time_column IS NOT NULL
)
SELECT 'staging_taxi' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM trip_records
UNION ALL SELECT 'staging_weather', count(*) FROM r
UNION ALL SELECT 'taxi_locations', count(*) FROM zone_lookup
UNION ALL SELECT 'time_table', count(*) FROM times
UNION ALL SELECT 'taxi_facts', count(*) FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0 AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
UNION ALL SELECT 'weather_facts', count(*) FROM r WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL AND rh IS NOT NULL AND pressure IS NOT NULL AND wspd IS NOT NULL AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL
