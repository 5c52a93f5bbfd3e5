-- Receipts of the keyed producer with 3 partitions: a key's partition is the first 8 hex digits of
-- its MD5 modulo 3 (keyless rows hash their sequence number); offsets are dense per topic partition
-- in msg_seq order.
WITH p AS (
  SELECT msg_seq, key, topic,
         CAST(CAST(('0x' || substr(md5(COALESCE(key, CAST(msg_seq AS VARCHAR))), 1, 8)) AS UBIGINT) % 3 AS INTEGER) AS "partition"
  FROM outbox
)
SELECT msg_seq, key, topic, "partition",
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY msg_seq) - 1 AS "offset"
FROM p
