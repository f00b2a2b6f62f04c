-- Support, predictions, true positives, precision, recall and F1 per folder.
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
cm AS (SELECT d.tag AS actual, s.prediction AS predicted, count(*) AS n FROM docs d JOIN scored s USING (rid) GROUP BY 1, 2),
t AS (
  SELECT tag, sum(support)::BIGINT AS support, sum(predicted)::BIGINT AS predicted, sum(tp)::BIGINT AS true_pos FROM (
    SELECT actual AS tag, n AS support, 0 AS predicted, CASE WHEN actual = predicted THEN n ELSE 0 END AS tp FROM cm
    UNION ALL SELECT predicted, 0, n, 0 FROM cm) GROUP BY tag
),
pr AS (SELECT *, CASE WHEN predicted > 0 THEN true_pos / predicted END AS precision, CASE WHEN support > 0 THEN true_pos / support END AS recall FROM t)
SELECT tag, support, predicted, true_pos, precision, recall,
  CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
       ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
