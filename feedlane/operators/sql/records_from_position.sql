-- Records of the topic from the doc-indexer group's position; nothing where it has none (latest).
WITH p AS (
  SELECT "partition", arg_max(committed_offset, commit_seq) AS position
  FROM offset_commits WHERE group_id = 'doc-indexer' AND topic = 'recentchange'
  GROUP BY "partition"
)
SELECT DISTINCT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp"
FROM change_records r JOIN p ON r."partition" = p."partition"
WHERE r.topic = 'recentchange' AND r."offset" >= p.position
