-- The five rows with the smallest record_id.
SELECT * FROM trip_records ORDER BY record_id LIMIT 5
