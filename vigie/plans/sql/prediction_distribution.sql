SELECT predicted_sentiment, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM scored_posts) AS percent
FROM scored_posts GROUP BY predicted_sentiment
