-- Per topic partition: offset range, record count and latest record time.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS records, max("timestamp") AS last_timestamp
FROM topic_messages GROUP BY topic, "partition"
