-- Class index of every tag of the train rows, by descending frequency, ties by tag.
WITH labelled AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('100:' || file), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS set
  FROM parsed_mail WHERE body IS NOT NULL AND tag IS NOT NULL
),
labels AS (
  SELECT tag, count(*)::BIGINT AS rows, (row_number() OVER (ORDER BY count(*) DESC, tag) - 1)::DOUBLE AS label
  FROM labelled WHERE set = 'train' GROUP BY tag
)
SELECT tag, rows, label FROM labels
