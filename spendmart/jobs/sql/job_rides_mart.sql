SELECT * FROM fact_daily_rides WHERE (SELECT bool_and(passed) FROM ride_key_checks)
