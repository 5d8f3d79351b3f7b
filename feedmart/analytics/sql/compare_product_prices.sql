-- The prices that each channel asks for each product, beside those of all channels.
WITH products AS (
    SELECT message_id AS id, first(object_class ORDER BY isnan(confidence), confidence DESC, object_class) AS product
    FROM raw_detections GROUP BY message_id
), offers AS (
    SELECT product, channel,
           try_cast(replace(regexp_extract(message, '[Pp][Rr][Ii][Cc][Ee]: *([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', '')
                    AS DOUBLE) AS price
    FROM raw_messages JOIN products USING (id)
    WHERE channel IS NOT NULL AND price > 0 AND price < 1000000000
)
SELECT product, channel, count(*) AS offers, min(price) AS min_price, median(price) AS median_price,
       max(price) AS max_price, median_price / any_value(market_price) AS price_index
FROM (SELECT *, median(price) OVER (PARTITION BY product) AS market_price FROM offers)
GROUP BY product, channel
