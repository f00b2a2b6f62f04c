-- Class log priors and per-term log weights of the naive Bayes model.
WITH labelled AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('100:' || file), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS set
  FROM parsed_mail WHERE body IS NOT NULL AND tag IS NOT NULL
),
tokens AS (
  SELECT *, list_filter(regexp_extract_all(lower(body), '[A-Za-z0-9_]+'), lambda x: NOT list_contains(['http', 'https', 'amp', 'rt', 't', 'c', 'the'], x)) AS filtered FROM labelled
),
train_terms AS (
  SELECT unnest(filtered) AS term FROM tokens WHERE set = 'train'
),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS "index", count(*)::BIGINT AS occurrences
  FROM train_terms GROUP BY term ORDER BY count(*) DESC, term LIMIT 500
),
labels AS (
  SELECT tag, count(*)::BIGINT AS rows, (row_number() OVER (ORDER BY count(*) DESC, tag) - 1)::DOUBLE AS label
  FROM labelled WHERE set = 'train' GROUP BY tag
),
counts AS (
  SELECT (SELECT count(*) FROM labels) AS K, (SELECT count(*) FROM labelled WHERE set = 'train') AS N,
         (SELECT count(*) FROM vocab) AS V
),
class_terms AS (
  SELECT t.tag, t.term, count(*) AS c
  FROM (SELECT tag, unnest(filtered) AS term FROM tokens WHERE set = 'train') t
  JOIN vocab USING (term)
  GROUP BY t.tag, t.term
),
class_totals AS (SELECT tag, sum(c) AS total FROM class_terms GROUP BY tag),
weights AS (
  SELECT l.tag, l.label, vb.term,
    ln((l.rows + 1) / (counts.N + counts.K)) AS log_prior,
    ln((coalesce(ct.c, 0) + 1) / (coalesce(tt.total, 0) + counts.V)) AS log_weight
  FROM labels l CROSS JOIN vocab vb CROSS JOIN counts
  LEFT JOIN class_terms ct ON ct.tag = l.tag AND ct.term = vb.term
  LEFT JOIN class_totals tt ON tt.tag = l.tag
)
SELECT tag, label, term, log_prior, log_weight FROM weights
