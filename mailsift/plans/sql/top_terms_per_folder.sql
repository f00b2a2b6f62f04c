-- The twenty most frequent filtered terms of each tag, ties by term, with their share.
WITH tokens AS (
  SELECT tag, list_filter(regexp_extract_all(lower(body), '[A-Za-z0-9_]+'), lambda x: NOT list_contains(['http', 'https', 'amp', 'rt', 't', 'c', 'the'], x)) AS filtered
  FROM parsed_mail WHERE body IS NOT NULL AND tag IS NOT NULL
),
totals AS (SELECT tag, sum(len(filtered)) AS total FROM tokens GROUP BY tag),
counts AS (SELECT tag, term, count(*) AS occurrences FROM (SELECT tag, unnest(filtered) AS term FROM tokens) GROUP BY tag, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY occurrences DESC, term) AS rank FROM counts)
SELECT r.tag, r.rank::INT AS rank, r.term, r.occurrences::BIGINT AS occurrences, r.occurrences / t.total AS share
FROM ranked r JOIN totals t USING (tag) WHERE r.rank <= 20
