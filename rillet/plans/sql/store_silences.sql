-- Gaps of over 24 hours between a store's records that follow each other, and up to the newest record of all.
WITH records AS (
  SELECT decode(key) AS key, "timestamp" AS silent_from, max("timestamp") OVER () AS newest
  FROM topic_messages WHERE topic = 'invoices'
), followed AS (
  SELECT *, lead(silent_from) OVER (PARTITION BY key ORDER BY silent_from) AS silent_until
  FROM records WHERE key IS NOT NULL
)
SELECT key, silent_from, silent_until, (epoch_us(coalesce(silent_until, newest)) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM followed WHERE epoch_us(coalesce(silent_until, newest)) - epoch_us(silent_from) > 86400000000
