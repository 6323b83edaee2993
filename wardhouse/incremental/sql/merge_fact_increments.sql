-- Merging load by load ends where a single build from all lines does.
SELECT * FROM activity_readings
