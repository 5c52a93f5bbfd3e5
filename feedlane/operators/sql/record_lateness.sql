-- Each record's stream time (running maximum per partition in offset order) and late flags.
WITH r AS (
  SELECT DISTINCT "partition", "offset", epoch_ms("timestamp") AS ts_ms
  FROM change_records WHERE topic = 'recentchange'
), s AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time_ms
  FROM r
)
SELECT "partition", "offset", ts_ms, stream_time_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 <= stream_time_ms AS late_10s,
       ts_ms - (((ts_ms % 60000) + 60000) % 60000) + 60000 <= stream_time_ms AS late_60s
FROM s
