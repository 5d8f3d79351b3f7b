-- The raw messages that staging drops.
SELECT id, channel, date, media IS NOT NULL AS fails_rule
FROM raw_messages
WHERE (message <> '' OR media) IS NOT TRUE
