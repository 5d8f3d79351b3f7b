-- The three reports as JSON documents.
-- uses: top_products, search_messages
WITH points AS (
    SELECT channel, strftime(timezone('UTC', date), '%Y-%m-%dT00:00:00Z') AS midnight, count(*) AS messages
    FROM raw_messages
    WHERE channel IS NOT NULL
    GROUP BY ALL
), results AS (
    SELECT place, {message_id: message_id, channel: channel, text: text,
                   date: strftime(timezone('UTC', date), '%Y-%m-%dT%H:%M:%SZ')} AS result
    FROM search_messages
)
SELECT 'top_products' AS report, 'all' AS subject,
       to_json({items: ifnull(list({product: product, mentions: mentions} ORDER BY place), [])})::VARCHAR AS body
FROM top_products
UNION ALL
SELECT 'channel_activity', channel,
       to_json({channel: channel,
                points: list({date: midnight, messages: messages} ORDER BY midnight NULLS LAST)})::VARCHAR
FROM points
GROUP BY channel
UNION ALL
SELECT 'search_messages', 'cream',
       to_json({query: 'cream', results: ifnull(list(result ORDER BY place), [])})::VARCHAR
FROM results
