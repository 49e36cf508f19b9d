SELECT make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS bin_start,
       count(predicted_sentiment) AS predictions,
       count(*) FILTER (WHERE predicted_sentiment = 1.0) AS positives,
       count(*) FILTER (WHERE predicted_sentiment = 0.0) AS negatives,
       avg(predicted_sentiment) AS mean_prediction
FROM scored_posts WHERE event_time IS NOT NULL GROUP BY 1
