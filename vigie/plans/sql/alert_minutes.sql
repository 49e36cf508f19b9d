SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS minute,
       count(predicted_sentiment) AS posts, avg(predicted_sentiment) AS positive_ratio,
       coalesce(avg(predicted_sentiment) < 0.35, false) AS alert
FROM scored_posts WHERE event_time IS NOT NULL GROUP BY 1
