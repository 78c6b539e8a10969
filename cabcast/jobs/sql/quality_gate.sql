-- The three staging checks with the default threshold of 744 reports; passed is observed = 0.
WITH checks AS (
WITH r AS (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p)
SELECT 1 AS check_no, 'temperature_range' AS check_name,
       CAST(count(*) FILTER (WHERE temp > 100 OR temp < -100) AS BIGINT) AS observed
FROM r
UNION ALL
SELECT 2, 'trip_distance', CAST(count(*) FILTER (WHERE trip_distance < 0) AS BIGINT)
FROM trip_records
UNION ALL
SELECT 3, 'weather_volume', CAST(count(*) < 744 AS BIGINT) FROM r
)
SELECT check_no, check_name, observed, observed = 0 AS passed FROM checks
