WITH m AS (SELECT "partition", "offset", "timestamp" AS broker_time, decode(value) AS v FROM post_stream),
j AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS o FROM m),
p AS (
  SELECT "partition", "offset", timezone('UTC', broker_time) AS broker_time,
         CASE WHEN json_type(o, '$.sentiment') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.sentiment') AS INTEGER) END AS sentiment,
         CASE WHEN json_type(o, '$.tweet_id') = 'VARCHAR' THEN json_extract_string(o, '$.tweet_id') END AS tweet_id,
         CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END AS date,
         CASE WHEN json_type(o, '$.user') = 'VARCHAR' THEN json_extract_string(o, '$.user') END AS "user",
         CASE WHEN json_type(o, '$.text') = 'VARCHAR' THEN json_extract_string(o, '$.text') END AS text,
         CASE WHEN json_type(o, '$.produced_at') = 'VARCHAR' THEN json_extract_string(o, '$.produced_at') END AS produced_at
  FROM j
),
posts AS (
  SELECT *, CASE WHEN regexp_matches(produced_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
                 THEN TRY_CAST(produced_at AS TIMESTAMP) END AS event_time,
         CASE WHEN sentiment = 0 THEN -1 WHEN sentiment = 4 THEN 1 ELSE 0 END AS score
  FROM p
),
o AS (SELECT event_time, unnest(regexp_extract_all(lower(text), '#([A-Za-z0-9_]+)', 1)) AS hashtag FROM posts WHERE event_time IS NOT NULL)
SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000) AS window_end, hashtag, count(*) AS occurrences
FROM o GROUP BY 1, 2, 3
