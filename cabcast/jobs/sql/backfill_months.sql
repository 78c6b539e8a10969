-- Staged rows, the first failing check and the facts of each month.
WITH months AS (SELECT CAST(m AS DATE) AS file_month FROM range(TIMESTAMP '2021-10-01', TIMESTAMP '2022-04-01', INTERVAL 1 MONTH) AS t(m)),
trips AS (
    SELECT file_month, count(*) AS n, count(*) FILTER (trip_distance < 0) AS bad, count(*) FILTER (fare_amount >= 0 AND total_amount >= 0 AND trip_distance IS NOT NULL) AS facts
    FROM trip_months GROUP BY 1
),
reports AS (
    SELECT CAST(date_trunc('month', obs_date) AS DATE) AS file_month, count(*) AS n,
           count(*) FILTER (o.temp > 100 OR o.temp < -100) AS bad,
           count(*) FILTER (o.valid_time_gmt IS NOT NULL AND o.temp IS NOT NULL AND o.dewPt IS NOT NULL AND o.rh IS NOT NULL AND o.pressure IS NOT NULL AND o.wspd IS NOT NULL AND o.precip_hrly IS NOT NULL AND o.feels_like IS NOT NULL AND o.wx_phrase IS NOT NULL) AS facts
    FROM station_payloads p, unnest(p.observations) AS u(o) WHERE p.station = 'ST-0042:9:ZZ' GROUP BY 1
),
checked AS (
    SELECT file_month, coalesce(t.n, 0) AS staged_trips, coalesce(r.n, 0) AS staged_reports,
           CASE WHEN r.bad > 0 THEN 1 WHEN t.bad > 0 THEN 2
                WHEN coalesce(r.n, 0) < 24 * day(last_day(file_month)) THEN 3 END AS failed_check,
           coalesce(t.facts, 0) AS trips, coalesce(r.facts, 0) AS weather
    FROM months LEFT JOIN trips t USING (file_month) LEFT JOIN reports r USING (file_month)
)
SELECT file_month, staged_trips, staged_reports, failed_check,
       CASE WHEN failed_check IS NULL THEN trips ELSE 0 END AS trip_facts,
       CASE WHEN failed_check IS NULL THEN weather ELSE 0 END AS weather_facts
FROM checked
