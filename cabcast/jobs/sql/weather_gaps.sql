-- Runs of local clock hours of January 2021 without any report.
WITH covered AS (
    SELECT DISTINCT date_trunc('hour', timezone('America/New_York', to_timestamp(valid_time_gmt))) AS h
    FROM (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p) WHERE valid_time_gmt IS NOT NULL
),
hours AS (SELECT h FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2021-02-01', INTERVAL 1 HOUR) AS t(h)),
empty AS (
    SELECT h, epoch(h) / 3600 - row_number() OVER (ORDER BY h) AS grp
    FROM hours WHERE h NOT IN (SELECT h FROM covered)
)
SELECT timezone('America/New_York', min(h)) AS gap_start,
       timezone('America/New_York', max(h) + INTERVAL 1 HOUR) AS gap_end,
       CAST(count(*) AS INTEGER) AS missing_hours
FROM empty GROUP BY grp
