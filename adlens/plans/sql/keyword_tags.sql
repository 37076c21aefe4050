-- K plus each pipe-separated keyword of 3 to 8 code points that is not a stop word.
WITH items AS (
    SELECT sessionid, unnest(string_split(coalesce(keywords, ''), '|')) AS item FROM ad_events
)
SELECT sessionid, 'K' || item AS tag, 1 AS weight
FROM items
WHERE length(item) BETWEEN 3 AND 8
  AND item NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
