-- Naive Bayes responses to every distinct request (NULL body: NULL scores).
-- include part_naive_bayes_weights
requests AS (
  SELECT request_id,
    CASE WHEN json_type(pj) = 'OBJECT' AND json_type(pj, '$.Body') = 'VARCHAR' THEN pj ->> '$.Body' END AS body
  FROM (SELECT DISTINCT request_id, CASE WHEN json_valid(payload) THEN payload END AS pj FROM predict_requests)
),
docs AS (
  SELECT row_number() OVER () AS rid, request_id, body,
    list_filter(regexp_extract_all(lower(body), '[A-Za-z0-9_]+'), lambda x: NOT list_contains(['http', 'https', 'amp', 'rt', 't', 'c', 'the'], x)) AS filtered
  FROM requests
),
-- include part_naive_bayes_scores
SELECT d.request_id, d.body, s.probability, s.prediction FROM docs d LEFT JOIN scored s USING (rid)
