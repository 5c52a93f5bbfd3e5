-- Latest non-null value per topic and key: highest offset within a partition, then the latest
-- timestamp across partitions, then the higher partition.
WITH r AS (
  SELECT DISTINCT topic, key, "partition", "offset", "timestamp", value
  FROM stats_changelog WHERE value IS NOT NULL
), last_in_partition AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key, "partition" ORDER BY "offset" DESC) AS rn FROM r
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "partition" DESC) AS rk
  FROM last_in_partition WHERE rn = 1
)
SELECT topic, upper(hex(key)) AS key_hex, value, "partition", "offset" FROM ranked WHERE rk = 1
