-- For every distinct request, up to five terms that speak for its predicted folder and against the runner-up.
-- include part_naive_bayes_weights
requests AS (
  SELECT DISTINCT request_id, CASE WHEN json_valid(payload) THEN payload END AS pj FROM predict_requests
),
docs AS (
  SELECT request_id AS rid,
    list_filter(regexp_extract_all(lower(CASE WHEN json_type(pj) = 'OBJECT' AND json_type(pj, '$.Body') = 'VARCHAR' THEN pj ->> '$.Body' END), '[A-Za-z0-9_]+'),
                lambda x: NOT list_contains(['http', 'https', 'amp', 'rt', 't', 'c', 'the'], x)) AS filtered
  FROM requests
),
-- include part_naive_bayes_scores
, reasons AS (
  SELECT t.rid, a.class_tag AS prediction, b.class_tag AS runner_up, t.term, t.cnt AS n, round(t.cnt * (wa.log_weight - wb.log_weight), 9) AS weight
  FROM doc_terms t
  JOIN probs a ON a.rid = t.rid AND a.pos = 1
  JOIN probs b ON b.rid = t.rid AND b.pos = 2
  JOIN weights wa ON wa.term = t.term AND wa.label = a.label
  JOIN weights wb ON wb.term = t.term AND wb.label = b.label
)
SELECT rid AS request_id, row_number() OVER (PARTITION BY rid ORDER BY weight DESC, term)::INT AS rank, prediction, runner_up, term, n, weight
FROM reasons WHERE weight > 0
QUALIFY rank <= 5
