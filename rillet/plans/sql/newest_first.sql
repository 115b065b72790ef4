-- Landed messages with position: 1 plus the number of rows with a strictly later timestamp.
SELECT key, VALUE_FIELDS, topic, "timestamp",
       rank() OVER (ORDER BY "timestamp" DESC)::BIGINT AS position
FROM landed_messages
