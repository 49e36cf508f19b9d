WITH r AS (
  SELECT tweet_id, timezone('UTC', event_time) AS event_time,
         row_number() OVER w AS seq,
         sum(CASE WHEN predicted_sentiment = 1.0 THEN 1 ELSE 0 END) OVER w AS cum_positives,
         sum(CASE WHEN predicted_sentiment = 0.0 THEN 1 ELSE 0 END) OVER w AS cum_negatives
  FROM scored_posts WHERE event_time IS NOT NULL
  WINDOW w AS (ORDER BY event_time, tweet_id NULLS FIRST, predicted_sentiment NULLS FIRST, "user" NULLS FIRST, text NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, tweet_id, event_time, CAST(cum_positives AS BIGINT) AS cum_positives, CAST(cum_negatives AS BIGINT) AS cum_negatives,
       seq AS cum_total, cum_positives / seq AS positive_ratio
FROM r
