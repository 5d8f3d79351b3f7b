-- Each channel's use of media, links, hashtags and mentions.
-- uses: stage_messages
SELECT channel, count(*) AS messages, avg((media IS TRUE)::INT) AS media_share, avg(has_url::INT) AS url_share,
       avg(has_hashtag::INT) AS hashtag_share, avg(has_mention::INT) AS mention_share,
       avg(length(message_text)) FILTER (message_text <> '') AS mean_text_length,
       count(DISTINCT from_id) AS senders
FROM stage_messages
GROUP BY channel
