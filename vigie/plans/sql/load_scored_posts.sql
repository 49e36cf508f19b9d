SELECT tweet_id, "user", text, timezone('UTC', event_time) AS event_time, predicted_sentiment,
       CASE WHEN predicted_sentiment = 1.0 THEN 'Positif' WHEN predicted_sentiment = 0.0 THEN 'Négatif' ELSE 'Inconnu' END AS sentiment_label
FROM scored_posts
