-- Every instant of the monthly files and all stations' reports, with the first month that has it.
-- In the hour that clocks repeat, a trip's time is read with the offset before the change.
WITH instants AS (
    SELECT file_month AS m, CASE WHEN tpep_pickup_datetime >= TIMESTAMP '2021-11-07 01:00:00' AND tpep_pickup_datetime < TIMESTAMP '2021-11-07 02:00:00'
                THEN timezone('UTC', tpep_pickup_datetime + INTERVAL 4 HOUR) ELSE timezone('America/New_York', tpep_pickup_datetime) END AS t FROM trip_months
    UNION ALL
    SELECT file_month, CASE WHEN tpep_dropoff_datetime >= TIMESTAMP '2021-11-07 01:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2021-11-07 02:00:00'
                THEN timezone('UTC', tpep_dropoff_datetime + INTERVAL 4 HOUR) ELSE timezone('America/New_York', tpep_dropoff_datetime) END FROM trip_months
    UNION ALL
    SELECT CAST(date_trunc('month', obs_date) AS DATE), to_timestamp(o.valid_time_gmt)
    FROM station_payloads p, unnest(p.observations) AS u(o)
),
first AS (SELECT t AS time_column, min(m) AS added_with FROM instants
          WHERE t IS NOT NULL AND m IN (SELECT file_month FROM trip_months) GROUP BY t)
SELECT time_column,
       CAST(extract(hour FROM timezone('America/New_York', time_column)) AS INTEGER) AS hour,
       CAST(extract(day FROM timezone('America/New_York', time_column)) AS INTEGER) AS day,
       CAST(extract(week FROM timezone('America/New_York', time_column)) AS INTEGER) AS week,
       CAST(extract(month FROM timezone('America/New_York', time_column)) AS INTEGER) AS month,
       CAST(extract(year FROM timezone('America/New_York', time_column)) AS INTEGER) AS year,
       CAST(extract(dow FROM timezone('America/New_York', time_column)) AS INTEGER) AS weekday,
       added_with
FROM first
