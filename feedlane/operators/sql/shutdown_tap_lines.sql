-- The tap consumer's lines for group tap-reader-shutdown: records of the topic from the group's position,
-- every record of partitions where it has none (earliest), one line per distinct coordinate.
WITH p AS (
  SELECT "partition", arg_max(committed_offset, commit_seq) AS position
  FROM offset_commits WHERE group_id = 'tap-reader-shutdown' AND topic = 'recentchange'
  GROUP BY "partition"
), r AS (
  SELECT DISTINCT c.key, c.value, c."partition", c."offset"
  FROM change_records c LEFT JOIN p ON c."partition" = p."partition"
  WHERE c.topic = 'recentchange' AND (p.position IS NULL OR c."offset" >= p.position)
)
SELECT "partition", "offset",
       'Key-Value: ' || COALESCE(key, 'null') || ' ' || COALESCE(value, 'null') ||
       ' | Partition: ' || CAST("partition" AS VARCHAR) || ' | Offset: ' || CAST("offset" AS VARCHAR) AS line
FROM r
