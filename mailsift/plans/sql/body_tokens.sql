-- Lower-case word tokens of every parsed body.
SELECT file, regexp_extract_all(lower(body), '[A-Za-z0-9_]+') AS words FROM parsed_mail WHERE body IS NOT NULL
