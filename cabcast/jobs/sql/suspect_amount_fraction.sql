-- Share of rows with a negative fare or total.
WITH c AS (
    SELECT count(*) FILTER (WHERE total_amount < 0 OR fare_amount < 0) AS suspect_rows,
           count(*) AS total_rows
    FROM trip_records
)
SELECT CAST(suspect_rows AS BIGINT) AS suspect_rows, CAST(total_rows AS BIGINT) AS total_rows,
       CASE WHEN total_rows > 0 THEN suspect_rows / total_rows END AS fraction,
       CASE WHEN total_rows > 0 THEN suspect_rows / total_rows < 0.01 END AS below_one_percent
FROM c
