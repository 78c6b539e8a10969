-- Every feature looked up at its own earlier hour.
WITH trips AS (
    SELECT DISTINCT record_id, PULocationID AS pu, DOLocationID AS dz,
           date_trunc('hour', timezone('America/New_York', tpep_pickup_datetime)) AS p,
           date_trunc('hour', timezone('America/New_York', tpep_dropoff_datetime)) AS d
    FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0 AND tpep_pickup_datetime IS NOT NULL
      AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
hours AS (
    SELECT timezone('America/New_York', h) AS hour_start
    FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2021-02-01', INTERVAL 1 HOUR) AS t(h)
),
rain AS (
    SELECT date_trunc('hour', to_timestamp(valid_time_gmt)) AS hour_start, max(precip_hrly) AS max_precip
    FROM (SELECT unnest(observations, recursive := true) FROM weather_payloads)
    WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL AND rh IS NOT NULL AND pressure IS NOT NULL
      AND wspd IS NOT NULL AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL
    GROUP BY 1
),
grid AS (
    SELECT z.pu AS location_id, h.hour_start, coalesce(r.n, 0) AS rides, coalesce(a.n, 0) AS arrivals, max_precip
    FROM (SELECT DISTINCT pu FROM trips WHERE p IN (SELECT hour_start FROM hours)) z CROSS JOIN hours h
    LEFT JOIN (SELECT pu, p, count(*) AS n FROM trips GROUP BY ALL) r ON r.pu = z.pu AND r.p = h.hour_start
    LEFT JOIN (SELECT dz, d, count(*) AS n FROM trips GROUP BY ALL) a ON a.dz = z.pu AND a.d = h.hour_start
    LEFT JOIN rain ON rain.hour_start = h.hour_start
)
SELECT g.location_id, g.hour_start, CAST(hour(timezone('America/New_York', g.hour_start)) AS INT) AS hour,
       CAST(dayofweek(timezone('America/New_York', g.hour_start)) AS INT) AS weekday, g.rides,
       before.rides AS rides_1h_before, week.rides AS rides_168h_before,
       CASE WHEN g.hour_start >= TIMESTAMPTZ '2021-01-02 00:00:00-05' THEN avg(g.rides) OVER (
           PARTITION BY g.location_id ORDER BY g.hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) END AS mean_rides_24h_before,
       before.arrivals AS arrivals_1h_before, before.max_precip AS max_precip_1h_before
FROM grid g
LEFT JOIN grid before ON before.location_id = g.location_id AND before.hour_start = g.hour_start - INTERVAL 1 HOUR
LEFT JOIN grid week ON week.location_id = g.location_id AND week.hour_start = g.hour_start - INTERVAL 168 HOUR
