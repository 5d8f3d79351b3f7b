-- The words that make up at least one in 500 of all words.
SELECT term, count(*) AS occurrences
FROM (SELECT lower(unnest(regexp_extract_all(message, '\p{L}{2,}'))) AS term FROM raw_messages)
GROUP BY term
QUALIFY occurrences * 500 >= sum(count(*)) OVER ()
