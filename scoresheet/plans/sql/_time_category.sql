-- The time category of the column time_control.
CASE WHEN {{base_seconds}} < 180 THEN 'Bullet'
     WHEN {{base_seconds}} < 600 THEN 'Blitz'
     WHEN {{base_seconds}} < 1800 THEN 'Rapid'
     WHEN {{base_seconds}} >= 1800 THEN 'Classical'
     ELSE 'Unknown' END
