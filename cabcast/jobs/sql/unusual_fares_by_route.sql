-- Quartiles read from each route's sorted list of fares, in quarters of a cent.
WITH trips AS (
    SELECT DISTINCT record_id, PULocationID AS pickup_location_id, DOLocationID AS drop_off_location_id, fare_amount,
           CAST(fare_amount * 100 AS BIGINT) AS cents
    FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0 AND tpep_pickup_datetime IS NOT NULL
      AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
routes AS (
    SELECT pickup_location_id, drop_off_location_id, count(*) AS n, list_sort(list(cents)) AS f
    FROM trips GROUP BY ALL HAVING count(*) >= 10
),
quartiles AS (
    SELECT *, f[(n - 1) // 4 + 1] * (4 - (n - 1) % 4) + f[least((n - 1) // 4 + 2, n)] * ((n - 1) % 4) AS q1,
           f[3 * (n - 1) // 4 + 1] * (4 - 3 * (n - 1) % 4) + f[least(3 * (n - 1) // 4 + 2, n)] * (3 * (n - 1) % 4) AS q3
    FROM routes
)
SELECT record_id, pickup_location_id, drop_off_location_id, fare_amount, n AS route_trips,
       CAST((q1 - 3 * (q3 - q1)) / 400 AS DECIMAL(18, 4)) AS low_limit, CAST((q3 + 3 * (q3 - q1)) / 400 AS DECIMAL(18, 4)) AS high_limit
FROM trips JOIN quartiles USING (pickup_location_id, drop_off_location_id)
WHERE 4 * cents < q1 - 3 * (q3 - q1) OR 4 * cents > q3 + 3 * (q3 - q1)
