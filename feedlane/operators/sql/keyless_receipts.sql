-- Receipts of the keyless producer with 3 partitions: the partition hashes the sequence number;
-- offsets are dense per topic partition in msg_seq order.
WITH p AS (
  SELECT msg_seq, topic,
         CAST(CAST(('0x' || substr(md5(CAST(msg_seq AS VARCHAR)), 1, 8)) AS UBIGINT) % 3 AS INTEGER) AS "partition"
  FROM outbox
)
SELECT msg_seq, topic, "partition",
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY msg_seq) - 1 AS "offset"
FROM p
