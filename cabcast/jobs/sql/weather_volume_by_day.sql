-- Per local date of January 2021: reports, distinct instants and distinct
-- local clock hours covered.
WITH r AS (
    SELECT valid_time_gmt, timezone('America/New_York', to_timestamp(valid_time_gmt)) AS local
    FROM (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p) WHERE valid_time_gmt IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS local_date
         FROM range(DATE '2021-01-01', DATE '2021-02-01', INTERVAL 1 DAY) AS t(d)),
per_day AS (
    SELECT CAST(local AS DATE) AS local_date, count(*) AS reports,
           count(DISTINCT valid_time_gmt) AS distinct_times,
           count(DISTINCT date_trunc('hour', local)) AS hours_covered
    FROM r GROUP BY 1
)
SELECT d.local_date, CAST(coalesce(reports, 0) AS BIGINT) AS reports,
       CAST(coalesce(distinct_times, 0) AS BIGINT) AS distinct_times,
       CAST(coalesce(hours_covered, 0) AS INTEGER) AS hours_covered,
       CAST(24 - coalesce(hours_covered, 0) AS INTEGER) AS missing_hours
FROM days d LEFT JOIN per_day USING (local_date)
