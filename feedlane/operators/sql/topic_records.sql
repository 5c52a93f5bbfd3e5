-- One row per distinct coordinate of the topic, envelope unchanged.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM change_records WHERE topic = 'recentchange'
