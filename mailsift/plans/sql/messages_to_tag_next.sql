-- The 100 least certain export messages of each predicted folder; equal bodies are one message.
-- include part_naive_bayes_weights
messages AS (
  SELECT min(file) AS file, body FROM (
    SELECT file, CASE WHEN contains(message, 'X-FileName:') AND contains(split_part(message, 'X-FileName:', 2), 'nsf')
                      THEN split_part(split_part(message, 'X-FileName:', 2), 'nsf', 2) END AS body
    FROM mail_export)
  WHERE body IS NOT NULL GROUP BY body
),
docs AS (
  SELECT row_number() OVER () AS rid, file, body,
    list_filter(regexp_extract_all(lower(body), '[A-Za-z0-9_]+'), lambda x: NOT list_contains(['http', 'https', 'amp', 'rt', 't', 'c', 'the'], x)) AS filtered
  FROM messages
),
-- include part_naive_bayes_scores
SELECT s.prediction, row_number() OVER (PARTITION BY s.prediction ORDER BY round(list_max(s.probability), 9), d.file, d.body)::INT AS rank, d.file,
  round(list_max(s.probability), 9) AS confidence
FROM docs d JOIN scored s USING (rid)
QUALIFY rank <= 100
