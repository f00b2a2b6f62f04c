-- Raw vocabulary-term counts of every labelled row, one row per term present.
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
rows AS (SELECT row_number() OVER () AS rid, file, filtered FROM tokens),
exploded AS (SELECT rid, file, unnest(filtered) AS term FROM rows)
SELECT e.file, e.term, v."index", count(*)::BIGINT AS n
FROM exploded e JOIN vocab v USING (term)
GROUP BY e.rid, e.file, e.term, v."index"
