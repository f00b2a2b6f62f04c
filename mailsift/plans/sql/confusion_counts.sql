-- Held-out rows per (actual, predicted) folder under naive Bayes.
-- include part_naive_bayes_weights
docs AS (SELECT row_number() OVER () AS rid, file, tag, subject, filtered FROM tokens WHERE set = 'test'),
-- include part_naive_bayes_scores
SELECT d.tag AS actual, s.prediction AS predicted, count(*)::BIGINT AS n
FROM docs d JOIN scored s USING (rid) GROUP BY 1, 2
