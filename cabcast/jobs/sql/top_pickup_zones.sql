-- The ten pickup zones with most trips, ties to the smaller id, with their share.
WITH t AS (SELECT PULocationID FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0),
per_zone AS (SELECT PULocationID AS pickup_location_id, count(*) AS trips FROM t GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY trips DESC, pickup_location_id) AS rank,
           trips / (SELECT count(*) FROM t) AS share
    FROM per_zone
)
SELECT CAST(rank AS INTEGER) AS rank, pickup_location_id, CAST(trips AS BIGINT) AS trips,
       CAST(share AS DOUBLE) AS share
FROM ranked WHERE rank <= 10
