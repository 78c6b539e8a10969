-- Non-missing values (not null, not NaN) in every column of the trip file.
WITH c AS (
    SELECT count(*) AS total_rows,
           count(record_id) AS c1, count(VendorID) AS c2, count(tpep_pickup_datetime) AS c3,
           count(tpep_dropoff_datetime) AS c4,
           count(*) FILTER (WHERE passenger_count IS NOT NULL AND NOT isnan(passenger_count)) AS c5,
           count(*) FILTER (WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)) AS c6,
           count(*) FILTER (WHERE RatecodeID IS NOT NULL AND NOT isnan(RatecodeID)) AS c7,
           count(store_and_fwd_flag) AS c8, count(PULocationID) AS c9, count(DOLocationID) AS c10,
           count(payment_type) AS c11, count(fare_amount) AS c12, count(extra) AS c13,
           count(mta_tax) AS c14, count(tip_amount) AS c15, count(tolls_amount) AS c16,
           count(improvement_surcharge) AS c17, count(total_amount) AS c18,
           count(congestion_surcharge) AS c19, count(airport_fee) AS c20,
           count(delivered_at) AS c21
    FROM trip_records
)
SELECT column_name, CAST(position AS INTEGER) AS position, CAST(non_null AS BIGINT) AS non_null,
       CAST(total_rows AS BIGINT) AS total_rows
FROM (
    SELECT total_rows, unnest([
        {'column_name': 'record_id', 'position': 1, 'non_null': c1},
        {'column_name': 'VendorID', 'position': 2, 'non_null': c2},
        {'column_name': 'tpep_pickup_datetime', 'position': 3, 'non_null': c3},
        {'column_name': 'tpep_dropoff_datetime', 'position': 4, 'non_null': c4},
        {'column_name': 'passenger_count', 'position': 5, 'non_null': c5},
        {'column_name': 'trip_distance', 'position': 6, 'non_null': c6},
        {'column_name': 'RatecodeID', 'position': 7, 'non_null': c7},
        {'column_name': 'store_and_fwd_flag', 'position': 8, 'non_null': c8},
        {'column_name': 'PULocationID', 'position': 9, 'non_null': c9},
        {'column_name': 'DOLocationID', 'position': 10, 'non_null': c10},
        {'column_name': 'payment_type', 'position': 11, 'non_null': c11},
        {'column_name': 'fare_amount', 'position': 12, 'non_null': c12},
        {'column_name': 'extra', 'position': 13, 'non_null': c13},
        {'column_name': 'mta_tax', 'position': 14, 'non_null': c14},
        {'column_name': 'tip_amount', 'position': 15, 'non_null': c15},
        {'column_name': 'tolls_amount', 'position': 16, 'non_null': c16},
        {'column_name': 'improvement_surcharge', 'position': 17, 'non_null': c17},
        {'column_name': 'total_amount', 'position': 18, 'non_null': c18},
        {'column_name': 'congestion_surcharge', 'position': 19, 'non_null': c19},
        {'column_name': 'airport_fee', 'position': 20, 'non_null': c20},
        {'column_name': 'delivered_at', 'position': 21, 'non_null': c21}
    ], recursive := true)
    FROM c
)
