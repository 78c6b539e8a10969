-- Suspect trips: fare or total below zero; a null amount is not negative.
SELECT * FROM trip_records WHERE total_amount < 0 OR fare_amount < 0
