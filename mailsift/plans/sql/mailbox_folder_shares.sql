-- Export rows per mailbox and predicted folder (NULL included), with the share of the mailbox.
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
doc_terms AS (
  SELECT rid, term, count(*) AS cnt FROM (SELECT rid, unnest(filtered) AS term FROM docs) JOIN vocab USING (term)
  GROUP BY rid, term
),
doc_sums AS (
  SELECT dt.rid, w.label, sum(dt.cnt * w.log_weight) AS s FROM doc_terms dt JOIN weights w USING (term)
  GROUP BY dt.rid, w.label
),
scores AS (
  SELECT d.rid, l.label, l.tag AS class_tag,
    ln((l.rows + 1) / (counts.N + counts.K)) + coalesce(ds.s, 0) AS score
  FROM docs d CROSS JOIN labels l CROSS JOIN counts
  LEFT JOIN doc_sums ds ON ds.rid = d.rid AND ds.label = l.label
  WHERE d.filtered IS NOT NULL
),
shifted AS (SELECT *, exp(score - max(score) OVER (PARTITION BY rid)) AS e FROM scores),
probs AS (
  SELECT *, e / sum(e) OVER (PARTITION BY rid) AS p,
    row_number() OVER (PARTITION BY rid ORDER BY score DESC, label) AS pos
  FROM shifted
),
scored AS (
  SELECT rid, list(p ORDER BY label) AS probability, max(CASE WHEN pos = 1 THEN class_tag END) AS prediction
  FROM probs GROUP BY rid
),
per_row AS (SELECT split_part(d.file, '/', 1) AS mailbox, s.prediction FROM docs d LEFT JOIN scored s USING (rid)),
mailbox_counts AS (SELECT mailbox, prediction, count(*)::BIGINT AS messages FROM per_row GROUP BY mailbox, prediction)
SELECT mailbox, prediction, messages, messages / sum(messages) OVER (PARTITION BY mailbox) AS share FROM mailbox_counts
