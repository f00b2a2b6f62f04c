-- Held-out rows naive Bayes puts in the wrong folder, with its confidence.
-- include part_naive_bayes_weights
docs AS (SELECT row_number() OVER () AS rid, file, tag, subject, filtered FROM tokens WHERE set = 'test'),
-- include part_naive_bayes_scores
SELECT d.file, d.subject, d.tag, s.prediction, list_max(s.probability) AS confidence,
  CASE WHEN l.label IS NOT NULL THEN s.probability[l.label::INT + 1] END AS actual_probability
FROM docs d JOIN scored s USING (rid) LEFT JOIN labels l ON l.tag = d.tag
WHERE s.prediction IS DISTINCT FROM d.tag
