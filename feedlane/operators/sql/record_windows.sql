-- Each record's 10-second and 1-minute window starts, rounding toward minus infinity.
WITH r AS (
  SELECT DISTINCT "partition", "offset", epoch_ms("timestamp") AS ts_ms
  FROM change_records WHERE topic = 'recentchange'
)
SELECT "partition", "offset", ts_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS start_10s_ms,
       ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS start_60s_ms
FROM r
