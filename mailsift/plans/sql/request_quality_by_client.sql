-- Deliveries, distinct, repeated, unusable and late requests per client (late: over an hour).
WITH r AS (
  SELECT client, request_id,
    CASE WHEN json_type(pj) = 'OBJECT' AND json_type(pj, '$.Body') = 'VARCHAR' THEN pj ->> '$.Body' END AS body,
    coalesce(received_at > sent_at + INTERVAL 1 HOUR, false) AS late
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM predict_requests)
)
SELECT client, count(*)::BIGINT AS deliveries, count(DISTINCT request_id)::BIGINT AS requests,
  (count(*) - count(DISTINCT request_id))::BIGINT AS repeated,
  count(DISTINCT CASE WHEN body IS NULL THEN request_id END)::BIGINT AS unusable,
  count(DISTINCT CASE WHEN late THEN request_id END)::BIGINT AS late
FROM r GROUP BY client
