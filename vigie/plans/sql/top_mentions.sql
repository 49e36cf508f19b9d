WITH o AS (SELECT unnest(regexp_extract_all(lower(text), '@([\p{L}\p{N}_]+)', 1)) AS mention FROM scored_posts),
c AS (SELECT mention, count(*) AS occurrences FROM o GROUP BY mention)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, mention) AS INTEGER) AS rank, mention, occurrences,
       (SELECT CAST(sum(occurrences) AS BIGINT) FROM c) AS total_occurrences, (SELECT count(*) FROM c) AS distinct_mentions
FROM c ORDER BY occurrences DESC, mention LIMIT 15
