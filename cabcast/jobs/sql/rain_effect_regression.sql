-- Least squares of rides on wet with a constant per (weekday, hour of day),
-- solved through deviations from the cell means.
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
    SELECT CAST(rides AS DOUBLE) AS y, CAST(wet AS INTEGER) AS x,
           extract(dow FROM timezone('America/New_York', hour_start)) AS wd,
           extract(hour FROM timezone('America/New_York', hour_start)) AS hr
    FROM hourly WHERE wet IS NOT NULL
),
cells AS (SELECT wd, hr, avg(y) AS my, avg(x) AS mx FROM rows GROUP BY wd, hr),
dev AS (SELECT y, x, x - mx AS dx, y - my AS dy FROM rows JOIN cells USING (wd, hr)),
s AS (
    SELECT sum(dx * dy) AS sxy, sum(dx * dx) AS sxx, sum(dy * dy) AS syy, count(*) AS n,
           count(*) FILTER (WHERE x > 0) AS wet_hours, sum(y) AS sy, sum(y * y) AS syy_raw
    FROM dev
)
SELECT CASE WHEN sxx > 1e-12 THEN sxy / sxx END AS rain_coefficient,
       CAST(n AS BIGINT) AS hours_used, CAST(wet_hours AS BIGINT) AS wet_hours,
       CASE WHEN syy_raw - sy * sy / n > 0
            THEN 1 - (syy - coalesce(CASE WHEN sxx > 1e-12 THEN sxy / sxx END, 0) * sxy)
                     / (syy_raw - sy * sy / n) END AS r_squared
FROM s
