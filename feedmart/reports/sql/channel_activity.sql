-- One channel's messages per UTC day.
SELECT timezone('UTC', date_trunc('day', timezone('UTC', date))) AS date, count(*) AS messages
FROM raw_messages
WHERE channel = 'zelvoria_market'
GROUP BY 1
