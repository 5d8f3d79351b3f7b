-- One channel's messages per posting time, labelled with the day.
SELECT timezone('UTC', date_trunc('day', timezone('UTC', posted))) AS date, count(*) AS messages
FROM (SELECT date AS posted FROM raw_messages WHERE channel = 'zelvoria_market')
GROUP BY posted
