-- Per New York local pickup date: trips, exact fare and paid sums, mean distance.
SELECT CAST(timezone('America/New_York', timezone('America/New_York', tpep_pickup_datetime)) AS DATE)
           AS pickup_date,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(fare_amount) AS DECIMAL(22, 2)) AS total_fare,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_paid,
       avg(trip_distance) AS mean_distance
FROM trip_records
WHERE fare_amount >= 0 AND total_amount >= 0
GROUP BY 1
