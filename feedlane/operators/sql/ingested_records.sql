-- Records the ingest job publishes: the frame values of the capture files, keyless, on partition
-- 0 of recentchange, with offsets dense in publish order (captured_at, capture_id, frame) and
-- the file's capture time as timestamp.
WITH frames AS (
  SELECT capture_id, captured_at,
         regexp_extract_all(regexp_replace(body, '\r\n?', chr(10), 'g'), '((?:[^\n]+\n)+)\n', 1) AS fs
  FROM feed_captures
), data AS (
  SELECT capture_id, captured_at,
         list_filter(
           list_transform(fs, lambda f: CASE
             WHEN len(regexp_extract_all(f, '(?m)^data(?::|$)', 0)) > 0
             THEN array_to_string(
                    list_transform(regexp_extract_all(f, '(?m)^data(?::|$) ?[^\n]*', 0),
                                   lambda l: regexp_replace(l, '^data:? ?', '')), chr(10))
           END),
           lambda v: v IS NOT NULL) AS vs
  FROM frames
), v AS (
  SELECT capture_id, CAST(i - 1 AS BIGINT) AS frame_no, captured_at, vs[i] AS value
  FROM data, range(1, len(vs) + 1) AS t(i)
)
SELECT capture_id, frame_no, 'recentchange' AS topic, 0 AS "partition",
       row_number() OVER (ORDER BY captured_at, capture_id, frame_no) - 1 AS "offset",
       captured_at AS "timestamp", value
FROM v
