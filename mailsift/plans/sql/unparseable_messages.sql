-- Export rows without a first-match body, with the reason.
SELECT file, reason FROM (
  SELECT file,
    CASE WHEN message IS NULL THEN 'null_message'
         WHEN NOT contains(message, 'X-FileName:') THEN 'no_filename'
         WHEN NOT contains(split_part(message, 'X-FileName:', 2), 'nsf') THEN 'no_nsf' END AS reason
  FROM mail_export
) WHERE reason IS NOT NULL
