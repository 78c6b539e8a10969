-- Cumulative shares of both files at every value of either.
WITH cells AS (
    SELECT file_month, unnest([
        {'column_name': 'VendorID', 'value': CAST(VendorID AS DOUBLE)},
        {'column_name': 'passenger_count', 'value': CAST(passenger_count AS DOUBLE)},
        {'column_name': 'trip_distance', 'value': CAST(trip_distance AS DOUBLE)},
        {'column_name': 'RatecodeID', 'value': CAST(RatecodeID AS DOUBLE)},
        {'column_name': 'PULocationID', 'value': CAST(PULocationID AS DOUBLE)},
        {'column_name': 'DOLocationID', 'value': CAST(DOLocationID AS DOUBLE)},
        {'column_name': 'payment_type', 'value': CAST(payment_type AS DOUBLE)},
        {'column_name': 'fare_amount', 'value': CAST(fare_amount AS DOUBLE)},
        {'column_name': 'extra', 'value': CAST(extra AS DOUBLE)},
        {'column_name': 'mta_tax', 'value': CAST(mta_tax AS DOUBLE)},
        {'column_name': 'tip_amount', 'value': CAST(tip_amount AS DOUBLE)},
        {'column_name': 'tolls_amount', 'value': CAST(tolls_amount AS DOUBLE)},
        {'column_name': 'improvement_surcharge', 'value': CAST(improvement_surcharge AS DOUBLE)},
        {'column_name': 'total_amount', 'value': CAST(total_amount AS DOUBLE)},
        {'column_name': 'congestion_surcharge', 'value': CAST(congestion_surcharge AS DOUBLE)},
        {'column_name': 'airport_fee', 'value': CAST(airport_fee AS DOUBLE)}
    ], recursive := true) FROM trip_months
),
cleaned AS (SELECT file_month, column_name, CASE WHEN NOT isnan(value) THEN value END AS value FROM cells),
pairs AS (
    SELECT file_month, column_name, value, 1 AS a, 0 AS b FROM cleaned
    UNION ALL SELECT CAST(file_month + INTERVAL 1 MONTH AS DATE), column_name, value, 0, 1 FROM cleaned
),
shares AS (
    SELECT file_month, column_name, count(*) FILTER (a = 1 AND value IS NULL) / sum(a) AS missing_share,
           count(*) FILTER (b = 1 AND value IS NULL) / sum(b) AS previous_missing_share
    FROM pairs GROUP BY ALL HAVING sum(a) > 0 AND sum(b) > 0
),
gaps AS (
    SELECT file_month, column_name, abs(
        sum(a) OVER up_to / nullif(sum(a) OVER (PARTITION BY file_month, column_name), 0)
        - sum(b) OVER up_to / nullif(sum(b) OVER (PARTITION BY file_month, column_name), 0)) AS gap
    FROM pairs WHERE value IS NOT NULL
    WINDOW up_to AS (PARTITION BY file_month, column_name ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT file_month, column_name, missing_share, previous_missing_share, distance
FROM shares LEFT JOIN (SELECT file_month, column_name, max(gap) AS distance FROM gaps GROUP BY ALL) USING (file_month, column_name)
