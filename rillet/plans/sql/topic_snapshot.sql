-- Every record of topic 'invoices', undecoded.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages WHERE topic = 'invoices'
