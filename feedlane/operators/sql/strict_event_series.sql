-- Records per 10-second window; a record is late when its window end is at most the largest
-- timestamp seen so far in its partition (offset order, copies counted once).
WITH r AS (
  SELECT DISTINCT "partition", "offset", epoch_ms("timestamp") AS ts
  FROM change_records WHERE topic = 'recentchange'
), s AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
         ts - (((ts % 10000) + 10000) % 10000) AS ws
  FROM r
)
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS count
FROM s WHERE ws + 10000 > st GROUP BY ws
