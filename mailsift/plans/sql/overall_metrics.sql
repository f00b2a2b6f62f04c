-- Micro precision, recall and F1 of naive Bayes on held-out rows.
-- include part_naive_bayes_weights
docs AS (SELECT row_number() OVER () AS rid, file, tag, subject, filtered FROM tokens WHERE set = 'test'),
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
c AS (SELECT count(*)::BIGINT AS test_rows, count(*) FILTER (WHERE d.tag = s.prediction)::BIGINT AS correct FROM docs d JOIN scored s USING (rid))
SELECT test_rows, correct, CASE WHEN test_rows > 0 THEN correct / test_rows END AS precision,
  CASE WHEN test_rows > 0 THEN correct / test_rows END AS recall, CASE WHEN test_rows > 0 THEN correct / test_rows END AS f1
FROM c
