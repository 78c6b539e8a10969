-- Landing keys delivered more than once, with their number of copies.
SELECT record_id, CAST(count(*) AS BIGINT) AS copies
FROM trip_records GROUP BY record_id HAVING count(*) > 1
