SELECT tweet_id, text,
       trim(regexp_replace(
         regexp_replace(
           replace(
             regexp_replace(
               regexp_replace(lower(coalesce(text, '')), 'http[^ \t\n\r\f\v]+', '', 'g'),
               '@[A-Za-z0-9_]+', '', 'g'),
             '#', ''),
           '[^a-z \t\n\r\f\v]', '', 'g'),
         '[ \t\n\r\f\v]+', ' ', 'g')) AS clean_text
FROM post_corpus
