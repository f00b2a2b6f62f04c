-- Body and validity of every request delivery.
SELECT request_id,
  CASE WHEN json_type(pj) = 'OBJECT' AND json_type(pj, '$.Body') = 'VARCHAR' THEN pj ->> '$.Body' END AS body,
  coalesce(json_type(pj) = 'OBJECT', false) AS valid
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM predict_requests)
