-- Trips without a passenger count (null or NaN); zero is a count.
SELECT * FROM trip_records WHERE passenger_count IS NULL OR isnan(passenger_count)
