WITH p AS (
  SELECT "user", count(tweet_id) AS posts, avg(predicted_sentiment) AS mean_prediction
  FROM scored_posts WHERE "user" IS NOT NULL GROUP BY "user"
), e AS (SELECT * FROM p WHERE posts >= 3 AND mean_prediction IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY mean_prediction DESC, posts DESC, "user") AS INTEGER) AS rank, "user", posts, mean_prediction
FROM e ORDER BY mean_prediction DESC, posts DESC, "user" LIMIT 10
