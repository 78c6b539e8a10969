-- Count, mean, sample deviation, min, interpolated quartiles and max of the
-- numeric staging columns, ignoring nulls and NaN.
WITH src AS (SELECT * FROM trip_records WHERE total_amount < 0 OR fare_amount < 0),
long AS (
    SELECT 'VendorID' AS column_name, CAST(VendorID AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'passenger_count' AS column_name, CAST(passenger_count AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'trip_distance' AS column_name, CAST(trip_distance AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'RatecodeID' AS column_name, CAST(RatecodeID AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'PULocationID' AS column_name, CAST(PULocationID AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'DOLocationID' AS column_name, CAST(DOLocationID AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'payment_type' AS column_name, CAST(payment_type AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'fare_amount' AS column_name, CAST(fare_amount AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'extra' AS column_name, CAST(extra AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'mta_tax' AS column_name, CAST(mta_tax AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'tip_amount' AS column_name, CAST(tip_amount AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'tolls_amount' AS column_name, CAST(tolls_amount AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'improvement_surcharge' AS column_name, CAST(improvement_surcharge AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'total_amount' AS column_name, CAST(total_amount AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'congestion_surcharge' AS column_name, CAST(congestion_surcharge AS DOUBLE) AS v FROM src
    UNION ALL
    SELECT 'airport_fee' AS column_name, CAST(airport_fee AS DOUBLE) AS v FROM src
)
, names AS (
    SELECT * FROM (VALUES ('VendorID'), ('passenger_count'), ('trip_distance'), ('RatecodeID'),
        ('PULocationID'), ('DOLocationID'), ('payment_type'), ('fare_amount'), ('extra'),
        ('mta_tax'), ('tip_amount'), ('tolls_amount'), ('improvement_surcharge'),
        ('total_amount'), ('congestion_surcharge'), ('airport_fee')) AS t(column_name)
),
stats AS (
    SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM long WHERE v IS NOT NULL AND NOT isnan(v)
    GROUP BY column_name
)
SELECT n.column_name, CAST(coalesce(s.count, 0) AS BIGINT) AS count, s.mean, s.std, s.min,
       s.p25, s.p50, s.p75, s.max
FROM names n LEFT JOIN stats s USING (column_name)
