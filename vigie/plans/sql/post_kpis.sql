WITH b AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE predicted_sentiment = 1.0) AS positives,
         count(*) FILTER (WHERE predicted_sentiment = 0.0) AS negatives,
         count(DISTINCT "user") AS distinct_users,
         timezone('UTC', min(event_time)) AS first_time, timezone('UTC', max(event_time)) AS last_time,
         coalesce((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6, 0.0) AS span_seconds
  FROM scored_posts
), a AS (
  SELECT count(*) AS n FROM (
    SELECT (epoch_us(event_time) // 60000000) AS m FROM scored_posts WHERE event_time IS NOT NULL
    GROUP BY 1 HAVING coalesce(avg(predicted_sentiment) < 0.35, false))
)
SELECT total, positives, negatives,
       CASE WHEN total > 0 THEN 100.0 * positives / total ELSE 0.0 END AS positive_percent,
       CASE WHEN total > 0 THEN 100.0 * negatives / total ELSE 0.0 END AS negative_percent,
       distinct_users,
       (SELECT count(DISTINCT h) FROM (SELECT unnest(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS h FROM scored_posts)) AS distinct_hashtags,
       (SELECT count(DISTINCT h) FROM (SELECT unnest(regexp_extract_all(lower(text), '@([\p{L}\p{N}_]+)', 1)) AS h FROM scored_posts)) AS distinct_mentions,
       first_time, last_time, span_seconds, total / greatest(span_seconds, 1.0) AS posts_per_second,
       (SELECT n FROM a) AS alert_minutes
FROM b
