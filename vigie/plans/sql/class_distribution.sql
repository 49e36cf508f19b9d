SELECT sentiment, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM post_corpus) AS percent
FROM post_corpus GROUP BY sentiment
