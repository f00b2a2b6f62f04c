-- Naive Bayes scores of every export row (NULL body: NULL scores), model fitted on the parsed table's train rows.
-- include part_naive_bayes_weights
export_rows AS (
  SELECT file, message,
    CASE WHEN contains(message, 'Message-ID:') THEN trim(split_part(split_part(message, 'Message-ID:', 2), chr(10), 1)) END AS message_id,
    CASE WHEN contains(CASE WHEN contains(message, 'X-FileName:') THEN split_part(message, 'X-FileName:', 2) END, 'nsf')
         THEN split_part(split_part(message, 'X-FileName:', 2), 'nsf', 2) END AS body
  FROM mail_export
),
docs AS (
  SELECT row_number() OVER () AS rid, file, message_id, body,
    list_filter(regexp_extract_all(lower(body), '[A-Za-z0-9_]+'), lambda x: NOT list_contains(['http', 'https', 'amp', 'rt', 't', 'c', 'the'], x)) AS filtered
  FROM export_rows
),
-- include part_naive_bayes_scores
SELECT d.file, d.message_id, s.probability, s.prediction FROM docs d LEFT JOIN scored s USING (rid)
