-- Naive Bayes (smoothing 1) class probabilities and folder of every held-out row.
-- include part_naive_bayes_weights
docs AS (SELECT row_number() OVER () AS rid, file, tag, subject, filtered FROM tokens WHERE set = 'test'),
-- include part_naive_bayes_scores
SELECT d.file, d.tag, s.probability, s.prediction FROM docs d JOIN scored s USING (rid)
