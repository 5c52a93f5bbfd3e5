-- Every record of the topic stored under topic_partition_offset, its value unparsed.
SELECT DISTINCT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS doc_id,
       value AS source
FROM change_records WHERE topic = 'recentchange'
