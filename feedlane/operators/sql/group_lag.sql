-- Committed position, end offset and lag per group and topic partition.
WITH c AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, commit_seq) AS position,
         arg_max(committed_at, commit_seq) AS committed_at
  FROM offset_commits GROUP BY group_id, topic, "partition"
), e AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_records GROUP BY topic, "partition"
)
SELECT c.group_id, c.topic, c."partition", c.position, c.committed_at, e.end_offset,
       e.end_offset - c.position AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
