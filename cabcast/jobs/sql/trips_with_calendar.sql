-- Each trip fact with the New York calendar fields of both its times.
WITH trips AS (
    SELECT record_id, timezone('America/New_York', tpep_pickup_datetime) AS a, timezone('America/New_York', tpep_dropoff_datetime) AS b
    FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance IS NOT NULL
)
SELECT record_id, a AS pickup_timestamp,
       CAST(extract(hour FROM timezone('America/New_York', a)) AS INTEGER) AS pickup_hour,
       CAST(extract(day FROM timezone('America/New_York', a)) AS INTEGER) AS pickup_day,
       CAST(extract(week FROM timezone('America/New_York', a)) AS INTEGER) AS pickup_week,
       CAST(extract(month FROM timezone('America/New_York', a)) AS INTEGER) AS pickup_month,
       CAST(extract(year FROM timezone('America/New_York', a)) AS INTEGER) AS pickup_year,
       CAST(extract(dow FROM timezone('America/New_York', a)) AS INTEGER) AS pickup_weekday,
       b AS dropoff_timestamp,
       CAST(extract(hour FROM timezone('America/New_York', b)) AS INTEGER) AS dropoff_hour,
       CAST(extract(day FROM timezone('America/New_York', b)) AS INTEGER) AS dropoff_day,
       CAST(extract(week FROM timezone('America/New_York', b)) AS INTEGER) AS dropoff_week,
       CAST(extract(month FROM timezone('America/New_York', b)) AS INTEGER) AS dropoff_month,
       CAST(extract(year FROM timezone('America/New_York', b)) AS INTEGER) AS dropoff_year,
       CAST(extract(dow FROM timezone('America/New_York', b)) AS INTEGER) AS dropoff_weekday
FROM trips
