-- Trips under way counted anew at every instant at which one starts or an hour begins.
WITH trips AS (
    SELECT DISTINCT record_id, timezone('America/New_York', tpep_pickup_datetime) AS p, timezone('America/New_York', tpep_dropoff_datetime) AS d
    FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0 AND tpep_pickup_datetime IS NOT NULL
      AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
hours AS (
    SELECT timezone('America/New_York', h) AS hour_start
    FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2021-02-01', INTERVAL 1 HOUR) AS t(h)
),
touched AS (
    SELECT hour_start, greatest(p, hour_start) AS s, least(d, hour_start + INTERVAL 1 HOUR) AS e
    FROM hours JOIN trips ON p < hour_start + INTERVAL 1 HOUR AND d > hour_start
    WHERE d > p AND epoch_us(d) - epoch_us(p) < 86400000000
),
peaks AS (
    SELECT hour_start, max(n) AS peak FROM (
        SELECT a.hour_start, a.s, count(*) AS n FROM (SELECT DISTINCT hour_start, s FROM touched) a
        JOIN touched b ON a.hour_start = b.hour_start AND b.s <= a.s AND a.s < b.e GROUP BY ALL)
    GROUP BY 1
),
means AS (SELECT hour_start, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS mean_under_way FROM touched GROUP BY 1),
rain AS (
    SELECT date_trunc('hour', to_timestamp(valid_time_gmt)) AS hour_start, max(precip_hrly) AS max_precip
    FROM (SELECT unnest(observations, recursive := true) FROM weather_payloads)
    WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL AND rh IS NOT NULL AND pressure IS NOT NULL
      AND wspd IS NOT NULL AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL
    GROUP BY 1
)
SELECT hour_start, coalesce(peak, 0) AS peak, coalesce(mean_under_way, 0.0) AS mean_under_way, max_precip > 0 AS wet
FROM hours LEFT JOIN peaks USING (hour_start) LEFT JOIN means USING (hour_start) LEFT JOIN rain USING (hour_start)
