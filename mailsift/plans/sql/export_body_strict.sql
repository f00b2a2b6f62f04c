-- Body of every export row under standard mail rules: all text after the first empty line.
SELECT file,
  CASE WHEN message IS NULL THEN NULL
       ELSE regexp_extract(regexp_replace(message, '^\s+', ''), '(?s)^.*?\n\r?\n(.*)', 1) END AS body
FROM mail_export
