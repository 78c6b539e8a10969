-- Child rows of the facts whose non-null reference has no parent.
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
trips AS (
    SELECT timezone('America/New_York', tpep_pickup_datetime) AS pickup,
           timezone('America/New_York', tpep_dropoff_datetime) AS dropoff,
           PULocationID, DOLocationID
    FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0 AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
weather AS (SELECT to_timestamp(valid_time_gmt) AS t FROM r WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL AND rh IS NOT NULL AND pressure IS NOT NULL AND wspd IS NOT NULL AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL),
zones AS (SELECT DISTINCT location_id FROM zone_lookup),
refs AS (
    SELECT 'taxi_facts.pickup_timestamp' AS child, 'time_table.time_column' AS parent,
           pickup::VARCHAR AS v, pickup IN (SELECT time_column FROM times) AS ok FROM trips
    UNION ALL
    SELECT 'taxi_facts.dropoff_timestamp', 'time_table.time_column', dropoff::VARCHAR,
           dropoff IN (SELECT time_column FROM times) FROM trips
    UNION ALL
    SELECT 'taxi_facts.pickup_location_id', 'taxi_locations.location_id', PULocationID::VARCHAR,
           PULocationID IN (SELECT location_id FROM zones) FROM trips
    UNION ALL
    SELECT 'taxi_facts.drop_off_location_id', 'taxi_locations.location_id', DOLocationID::VARCHAR,
           DOLocationID IN (SELECT location_id FROM zones) FROM trips
    UNION ALL
    SELECT 'weather_facts.time_column', 'time_table.time_column', t::VARCHAR,
           t IN (SELECT time_column FROM times) FROM weather
)
SELECT child, parent,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT ok) AS BIGINT) AS orphan_values,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT ok) = 0 AS passed
FROM refs GROUP BY child, parent
