-- Records whose first delivery came more than 24 hours after the pickup,
-- the pickup read as New York wall clock.
WITH firsts AS (
    SELECT record_id, min(tpep_pickup_datetime) AS wall, min(delivered_at) AS delivered_at
    FROM trip_records GROUP BY record_id
)
SELECT record_id, timezone('America/New_York', wall) AS pickup_timestamp, delivered_at,
       CAST(trunc(epoch(delivered_at) - epoch(timezone('America/New_York', wall))) AS BIGINT)
           AS delay_seconds
FROM firsts
WHERE epoch(delivered_at) - epoch(timezone('America/New_York', wall)) > 86400
