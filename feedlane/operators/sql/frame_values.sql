-- Record values of captured event-stream files: line ends normalized to LF, frames are runs of
-- non-empty lines ended by a blank line, a frame's data lines (field name exactly "data", one
-- optional space after the colon) joined with LF; frames without data and an unterminated last
-- frame give nothing.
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
)
SELECT capture_id, CAST(i - 1 AS BIGINT) AS frame_no, captured_at, vs[i] AS value
FROM data, range(1, len(vs) + 1) AS t(i)
