-- One row per landing key; copies sharing a record_id are identical.
SELECT DISTINCT ON (record_id) * FROM trip_records
