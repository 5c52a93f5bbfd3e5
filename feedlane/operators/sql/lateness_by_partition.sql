-- Per partition and window size: all records, kept and late under the strict rule.
WITH r AS (
  SELECT DISTINCT "partition", "offset", epoch_ms("timestamp") AS ts_ms
  FROM change_records WHERE topic = 'recentchange'
), s AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
  FROM r
), w AS (SELECT * FROM s CROSS JOIN (VALUES (10000), (60000)) AS t(window_ms))
SELECT "partition", CAST(window_ms AS BIGINT) AS window_ms, count(*) AS records,
       count(*) FILTER (WHERE ts_ms - (((ts_ms % window_ms) + window_ms) % window_ms) + window_ms > st) AS kept,
       count(*) FILTER (WHERE ts_ms - (((ts_ms % window_ms) + window_ms) % window_ms) + window_ms <= st) AS late
FROM w GROUP BY "partition", window_ms
