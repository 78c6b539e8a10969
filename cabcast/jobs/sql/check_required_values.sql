-- Missing values in each required column over the rows that would become facts.
WITH r AS (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p),
t AS (SELECT * FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0),
counts AS (
    SELECT 'taxi_facts' AS table_name, 'tpep_pickup_datetime' AS column_name,
           count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_count FROM t
    UNION ALL SELECT 'taxi_facts', 'tpep_dropoff_datetime', count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) FROM t
    UNION ALL SELECT 'taxi_facts', 'trip_distance', count(*) FILTER (WHERE trip_distance IS NULL) FROM t
    UNION ALL SELECT 'taxi_facts', 'PULocationID', count(*) FILTER (WHERE PULocationID IS NULL) FROM t
    UNION ALL SELECT 'taxi_facts', 'DOLocationID', count(*) FILTER (WHERE DOLocationID IS NULL) FROM t
    UNION ALL SELECT 'weather_facts', 'valid_time_gmt', count(*) FILTER (WHERE valid_time_gmt IS NULL) FROM r
    UNION ALL SELECT 'weather_facts', 'temp', count(*) FILTER (WHERE temp IS NULL) FROM r
    UNION ALL SELECT 'weather_facts', 'dewPt', count(*) FILTER (WHERE dewPt IS NULL) FROM r
    UNION ALL SELECT 'weather_facts', 'rh', count(*) FILTER (WHERE rh IS NULL) FROM r
    UNION ALL SELECT 'weather_facts', 'pressure', count(*) FILTER (WHERE pressure IS NULL) FROM r
    UNION ALL SELECT 'weather_facts', 'wspd', count(*) FILTER (WHERE wspd IS NULL) FROM r
    UNION ALL SELECT 'weather_facts', 'precip_hrly', count(*) FILTER (WHERE precip_hrly IS NULL) FROM r
    UNION ALL SELECT 'weather_facts', 'feels_like', count(*) FILTER (WHERE feels_like IS NULL) FROM r
    UNION ALL SELECT 'weather_facts', 'wx_phrase', count(*) FILTER (WHERE wx_phrase IS NULL) FROM r
)
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
FROM counts
