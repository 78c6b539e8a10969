-- The rain coefficient within and outside rush hours, through deviations from cell means.
WITH hours AS (
    SELECT timezone('America/New_York', h) AS hour_start
    FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2021-02-01', INTERVAL 1 HOUR) AS t(h)
),
rides AS (
    SELECT timezone('America/New_York', date_trunc('hour', timezone('America/New_York',
               timezone('America/New_York', tpep_pickup_datetime)))) AS hour_start,
           count(*) AS rides
    FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0 GROUP BY 1
),
reports AS (
    SELECT timezone('America/New_York', date_trunc('hour', timezone('America/New_York',
               to_timestamp(valid_time_gmt)))) AS hour_start,
           count(DISTINCT valid_time_gmt) AS reports, max(precip_hrly) AS max_precip
    FROM (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p) WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL AND rh IS NOT NULL AND pressure IS NOT NULL AND wspd IS NOT NULL AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL GROUP BY 1
),
hourly AS (
    SELECT h.hour_start, CAST(coalesce(rides, 0) AS BIGINT) AS rides,
           CAST(coalesce(reports, 0) AS BIGINT) AS reports, max_precip, max_precip > 0 AS wet
    FROM hours h LEFT JOIN rides USING (hour_start) LEFT JOIN reports USING (hour_start)
),
rows AS (
    SELECT CAST(rides AS DOUBLE) AS y, CAST(wet AS INTEGER) AS x, dayofweek(t) AS d, hour(t) AS h,
           dayofweek(t) BETWEEN 1 AND 5 AND hour(t) IN (7, 8, 9, 16, 17, 18) AS rush
    FROM (SELECT *, timezone('America/New_York', hour_start) AS t FROM hourly) WHERE wet IS NOT NULL
),
dev AS (SELECT *, x - avg(x) OVER (PARTITION BY d, h) AS dx, y - avg(y) OVER (PARTITION BY d, h) AS dy FROM rows),
fit AS (
    SELECT rush, CASE WHEN sum(dx * dx) > 1e-12 THEN sum(dx * dy) / sum(dx * dx) END AS b, count(*) AS n,
           sum(x) AS wet, sum(dy * dy) AS syy, sum(dx * dy) AS sxy, var_pop(y) * count(*) AS total
    FROM dev GROUP BY 1
)
SELECT rush_hour, b AS rain_coefficient, coalesce(n, 0) AS hours_used, CAST(coalesce(wet, 0) AS BIGINT) AS wet_hours,
       CASE WHEN total > 0 THEN 1 - (syy - coalesce(b, 0) * sxy) / total END AS r_squared
FROM (VALUES (false), (true)) AS c(rush_hour) LEFT JOIN fit ON rush = rush_hour
