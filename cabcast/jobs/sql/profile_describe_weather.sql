-- Count, mean, sample deviation, min, interpolated quartiles and max of the
-- numeric weather fields over every report.
WITH r AS (SELECT unnest(observations, recursive := true) FROM weather_payloads),
long AS (
    SELECT 'valid_time_gmt' AS column_name, CAST(valid_time_gmt AS DOUBLE) AS v FROM r
    UNION ALL SELECT 'temp', CAST(temp AS DOUBLE) FROM r
    UNION ALL SELECT 'dewPt', CAST(dewPt AS DOUBLE) FROM r
    UNION ALL SELECT 'rh', CAST(rh AS DOUBLE) FROM r
    UNION ALL SELECT 'pressure', pressure FROM r
    UNION ALL SELECT 'wspd', CAST(wspd AS DOUBLE) FROM r
    UNION ALL SELECT 'precip_hrly', precip_hrly FROM r
    UNION ALL SELECT 'feels_like', CAST(feels_like AS DOUBLE) FROM r
),
names AS (
    SELECT * FROM (VALUES ('valid_time_gmt'), ('temp'), ('dewPt'), ('rh'), ('pressure'),
        ('wspd'), ('precip_hrly'), ('feels_like')) AS t(column_name)
),
stats AS (
    SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM long WHERE v IS NOT NULL AND NOT isnan(v)
    GROUP BY column_name
)
SELECT n.column_name, CAST(coalesce(s.count, 0) AS BIGINT) AS count, s.mean, s.std, s.min,
       s.p25, s.p50, s.p75, s.max
FROM names n LEFT JOIN stats s USING (column_name)
