SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS minute,
       count(*) FILTER (WHERE predicted_sentiment = 0.0) AS negatives,
       count(*) FILTER (WHERE predicted_sentiment = 1.0) AS positives
FROM scored_posts WHERE event_time IS NOT NULL AND predicted_sentiment IS NOT NULL GROUP BY 1
