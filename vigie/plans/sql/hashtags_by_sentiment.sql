WITH o AS (
  SELECT CASE WHEN predicted_sentiment = 1.0 THEN 'positive' ELSE 'negative' END AS class,
         unnest(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS hashtag
  FROM scored_posts
), c AS (SELECT class, hashtag, count(*) AS occurrences FROM o GROUP BY class, hashtag),
r AS (SELECT class, CAST(row_number() OVER (PARTITION BY class ORDER BY occurrences DESC, hashtag) AS INTEGER) AS rank, hashtag, occurrences FROM c)
SELECT * FROM r WHERE rank <= 10
