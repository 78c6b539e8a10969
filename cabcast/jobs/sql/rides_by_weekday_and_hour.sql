-- Average pickups per weekday (0 Sunday) and local hour over January 2021.
WITH t AS (
    SELECT timezone('America/New_York', timezone('America/New_York', tpep_pickup_datetime)) AS l
    FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0
),
inrange AS (SELECT * FROM t WHERE CAST(l AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'),
rides AS (
    SELECT extract(dow FROM l) AS weekday, extract(hour FROM l) AS hour, count(*) AS rides
    FROM inrange GROUP BY 1, 2
),
dates AS (
    SELECT extract(dow FROM d) AS weekday, count(*) AS dates
    FROM range(DATE '2021-01-01', DATE '2021-02-01', INTERVAL 1 DAY) AS r(d) GROUP BY 1
),
cells AS (SELECT w AS weekday, h AS hour FROM range(7) AS a(w), range(24) AS b(h))
SELECT CAST(c.weekday AS INTEGER) AS weekday, CAST(c.hour AS INTEGER) AS hour,
       CAST(coalesce(r.rides, 0) AS BIGINT) AS rides, CAST(coalesce(d.dates, 0) AS INTEGER) AS dates,
       CASE WHEN coalesce(d.dates, 0) > 0 THEN coalesce(r.rides, 0) / d.dates END AS mean_rides
FROM cells c
LEFT JOIN rides r ON r.weekday = c.weekday AND r.hour = c.hour
LEFT JOIN dates d ON d.weekday = c.weekday
