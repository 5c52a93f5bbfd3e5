-- Records per 10-second window with no record dropped as late (copies counted once).
WITH r AS (
  SELECT DISTINCT "partition", "offset", epoch_ms("timestamp") AS ts
  FROM change_records WHERE topic = 'recentchange'
), s AS (SELECT ts - (((ts % 10000) + 10000) % 10000) AS ws FROM r)
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS count FROM s GROUP BY ws
