SELECT * EXCLUDE monthly_per_100k FROM monthly_readings
