SELECT "user", count(tweet_id) AS posts, avg(predicted_sentiment) AS mean_prediction,
       count(*) FILTER (WHERE predicted_sentiment = 1.0) AS positives,
       count(*) FILTER (WHERE predicted_sentiment = 0.0) AS negatives,
       count(tweet_id) >= 3 AS active
FROM scored_posts WHERE "user" IS NOT NULL GROUP BY "user"
