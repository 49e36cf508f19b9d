SELECT sentiment, tweet_id, date, query, "user", text,
       CAST(CASE WHEN sentiment = 0 THEN -1 WHEN sentiment = 4 THEN 1 ELSE 0 END AS INTEGER) AS sentiment_score,
       CASE WHEN sentiment = 4 THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
       CASE WHEN sentiment = 4 THEN 'Positif' ELSE 'Négatif' END AS sentiment_label
FROM post_corpus
