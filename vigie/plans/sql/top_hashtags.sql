WITH o AS (SELECT unnest(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS hashtag FROM scored_posts),
c AS (SELECT hashtag, count(*) AS occurrences FROM o GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, hashtag) AS INTEGER) AS rank, hashtag, occurrences,
       (SELECT CAST(sum(occurrences) AS BIGINT) FROM c) AS total_occurrences, (SELECT count(*) FROM c) AS distinct_hashtags
FROM c ORDER BY occurrences DESC, hashtag LIMIT 20
