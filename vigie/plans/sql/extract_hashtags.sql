WITH r AS (
  SELECT tweet_id, 'ascii' AS rule, regexp_extract_all(lower(text), '#([A-Za-z0-9_]+)', 1) AS tags FROM post_corpus
  UNION ALL
  SELECT tweet_id, 'unicode', regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1) FROM post_corpus
)
SELECT tweet_id, rule, CAST(i AS INTEGER) AS position, tags[i] AS hashtag
FROM r, range(1, CAST(coalesce(len(tags), 0) + 1 AS BIGINT)) t(i)
