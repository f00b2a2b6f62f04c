-- Train/test set of every labelled row: md5 bucket of '100:' || file, below 70 is train.
WITH labelled AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('100:' || file), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS set
  FROM parsed_mail WHERE body IS NOT NULL AND tag IS NOT NULL
)
SELECT file, set FROM labelled
