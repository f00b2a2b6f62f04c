-- Tokens of every parsed body without the stop words.
SELECT file, list_filter(regexp_extract_all(lower(body), '[A-Za-z0-9_]+'), lambda x: NOT list_contains(['http', 'https', 'amp', 'rt', 't', 'c', 'the'], x)) AS filtered
FROM parsed_mail WHERE body IS NOT NULL
