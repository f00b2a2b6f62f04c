-- Held-out rows whose top probability reaches each threshold, and how many of them are right.
-- include part_naive_bayes_weights
docs AS (SELECT row_number() OVER () AS rid, tag, filtered FROM tokens WHERE set = 'test'),
-- include part_naive_bayes_scores
, sure AS (SELECT d.tag = s.prediction AS hit, list_max(s.probability) AS confidence FROM docs d JOIN scored s USING (rid)),
counted AS (
  SELECT t AS threshold, (SELECT count(*) FROM sure WHERE confidence >= t) AS sorted, (SELECT count(*) FROM sure WHERE confidence >= t AND hit) AS correct
  FROM (SELECT unnest([0, 0.5, 0.9, 0.99, 0.999, 0.9999]::DOUBLE[]) AS t)
)
SELECT threshold, sorted, correct, CASE WHEN total > 0 THEN sorted / total END AS sorted_share, CASE WHEN sorted > 0 THEN correct / sorted END AS accuracy
FROM counted CROSS JOIN (SELECT count(*) AS total FROM sure)
