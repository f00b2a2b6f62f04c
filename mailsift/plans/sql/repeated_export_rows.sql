-- Export files occurring in more than one row: copies and distinct message values (NULL is one).
SELECT file, count(*)::BIGINT AS copies,
  (count(DISTINCT message) + max(CASE WHEN message IS NULL THEN 1 ELSE 0 END))::BIGINT AS variants
FROM mail_export GROUP BY file HAVING count(*) > 1
