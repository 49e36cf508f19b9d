WITH p AS (
  SELECT "user", count(tweet_id) AS posts, avg(predicted_sentiment) AS mean_prediction
  FROM scored_posts WHERE "user" IS NOT NULL GROUP BY "user"
)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, "user") AS INTEGER) AS rank, "user", posts, mean_prediction
FROM p ORDER BY posts DESC, "user" LIMIT 15
