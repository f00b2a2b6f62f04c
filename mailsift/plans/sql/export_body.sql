-- Body of every export row: after the first 'X-FileName:', between the first and second 'nsf'.
WITH t AS (
  SELECT file, message,
    CASE WHEN contains(message, 'X-FileName:') THEN split_part(message, 'X-FileName:', 2) END AS tail
  FROM mail_export
)
SELECT file, CASE WHEN contains(tail, 'nsf') THEN split_part(tail, 'nsf', 2) END AS body
FROM t
