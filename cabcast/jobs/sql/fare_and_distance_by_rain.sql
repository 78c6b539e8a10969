-- Matched trips in rain and dry weather: mean fare, paid beyond fare,
-- distance and minutes from pickup to drop-off.
WITH trips AS (
    SELECT row_number() OVER () AS rid,
           timezone('America/New_York', tpep_pickup_datetime) AS pickup,
           timezone('America/New_York', tpep_dropoff_datetime) AS dropoff,
           PULocationID, fare_amount, total_amount, trip_distance
    FROM trip_records
    WHERE fare_amount >= 0 AND total_amount >= 0
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
weather AS (
    SELECT to_timestamp(o.valid_time_gmt) AS time_column, o.temp, o.dewPt, o.rh, o.pressure,
           o.wspd, o.precip_hrly, o.feels_like, o.wx_phrase
    FROM weather_payloads p, unnest(p.observations) AS u(o)
    WHERE o.valid_time_gmt IS NOT NULL AND o.temp IS NOT NULL AND o.dewPt IS NOT NULL
      AND o.rh IS NOT NULL AND o.pressure IS NOT NULL AND o.wspd IS NOT NULL
      AND o.precip_hrly IS NOT NULL AND o.feels_like IS NOT NULL AND o.wx_phrase IS NOT NULL
),
ranked AS (
    SELECT t.*, w.*,
           row_number() OVER (
               PARTITION BY t.rid
               ORDER BY abs(epoch(w.time_column) - epoch(t.pickup)), w.time_column, w.temp,
                        w.dewPt, w.rh, w.pressure, w.wspd, w.precip_hrly, w.feels_like,
                        w.wx_phrase) AS ranking
    FROM trips t
    JOIN weather w ON abs(epoch(w.time_column) - epoch(t.pickup)) <= 3600
),
matched AS (
    SELECT *, timezone('America/New_York', pickup) AS local_pickup
    FROM ranked WHERE ranking = 1
)
SELECT precip_hrly > 0 AS rain,
       CAST(count(*) AS BIGINT) AS trips,
       avg(CAST(fare_amount AS DOUBLE)) AS mean_fare,
       avg(CAST(total_amount - fare_amount AS DOUBLE)) AS mean_paid_minus_fare,
       avg(trip_distance) AS mean_distance,
       avg((epoch(dropoff) - epoch(pickup)) / 60.0) AS mean_minutes
FROM matched
GROUP BY rain
