-- Six New York calendar fields for every distinct staged instant.
WITH r AS (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p),
times AS (
    SELECT DISTINCT time_column FROM (
        SELECT timezone('America/New_York', tpep_pickup_datetime) AS time_column FROM trip_records
        UNION ALL
        SELECT timezone('America/New_York', tpep_dropoff_datetime) FROM trip_records
        UNION ALL
        SELECT to_timestamp(valid_time_gmt) FROM r
    ) WHERE time_column IS NOT NULL
)
SELECT time_column,
       CAST(extract(hour FROM timezone('America/New_York', time_column)) AS INTEGER) AS hour,
       CAST(extract(day FROM timezone('America/New_York', time_column)) AS INTEGER) AS day,
       CAST(extract(week FROM timezone('America/New_York', time_column)) AS INTEGER) AS week,
       CAST(extract(month FROM timezone('America/New_York', time_column)) AS INTEGER) AS month,
       CAST(extract(year FROM timezone('America/New_York', time_column)) AS INTEGER) AS year,
       CAST(extract(dow FROM timezone('America/New_York', time_column)) AS INTEGER) AS weekday
FROM times
