-- Class names of the stored model in label order.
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
)
SELECT label::INT AS label, tag FROM labels
