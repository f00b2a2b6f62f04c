-- Fifteen headers of every export row under standard mail rules: header block only,
-- names at line start in any case, folded lines joined, LF or CRLF.
WITH b AS (
  SELECT file, msg,
    regexp_replace(
      regexp_replace(
        CASE WHEN regexp_matches(msg, '\n\r?\n') THEN regexp_extract(msg, '(?s)^(.*?)\n\r?\n', 1) ELSE msg END,
        '\r\n', chr(10), 'g'),
      '\n([ \t])', '\1', 'g') AS hb
  FROM (SELECT file, regexp_replace(message, '^\s+', '') AS msg FROM mail_export) m
)
SELECT file,
  CASE WHEN regexp_matches(hb, '(?im)^Message-ID:') THEN regexp_replace(regexp_extract(hb, '(?im)^Message-ID:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS message_id,
  CASE WHEN regexp_matches(hb, '(?im)^Date:') THEN regexp_replace(regexp_extract(hb, '(?im)^Date:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS sent_date,
  CASE WHEN regexp_matches(hb, '(?im)^From:') THEN regexp_replace(regexp_extract(hb, '(?im)^From:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS from_addr,
  CASE WHEN regexp_matches(hb, '(?im)^To:') THEN regexp_replace(regexp_extract(hb, '(?im)^To:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS to_addrs,
  CASE WHEN regexp_matches(hb, '(?im)^Subject:') THEN regexp_replace(regexp_extract(hb, '(?im)^Subject:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS subject,
  CASE WHEN regexp_matches(hb, '(?im)^Mime-Version:') THEN regexp_replace(regexp_extract(hb, '(?im)^Mime-Version:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS mime_version,
  CASE WHEN regexp_matches(hb, '(?im)^Content-Type:') THEN regexp_replace(regexp_extract(hb, '(?im)^Content-Type:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS content_type,
  CASE WHEN regexp_matches(hb, '(?im)^Content-Transfer-Encoding:') THEN regexp_replace(regexp_extract(hb, '(?im)^Content-Transfer-Encoding:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS content_transfer_encoding,
  CASE WHEN regexp_matches(hb, '(?im)^X-From:') THEN regexp_replace(regexp_extract(hb, '(?im)^X-From:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS x_from,
  CASE WHEN regexp_matches(hb, '(?im)^X-To:') THEN regexp_replace(regexp_extract(hb, '(?im)^X-To:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS x_to,
  CASE WHEN regexp_matches(hb, '(?im)^X-cc:') THEN regexp_replace(regexp_extract(hb, '(?im)^X-cc:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS x_cc,
  CASE WHEN regexp_matches(hb, '(?im)^X-bcc:') THEN regexp_replace(regexp_extract(hb, '(?im)^X-bcc:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS x_bcc,
  CASE WHEN regexp_matches(hb, '(?im)^X-Folder:') THEN regexp_replace(regexp_extract(hb, '(?im)^X-Folder:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS x_folder,
  CASE WHEN regexp_matches(hb, '(?im)^X-Origin:') THEN regexp_replace(regexp_extract(hb, '(?im)^X-Origin:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS x_origin,
  CASE WHEN regexp_matches(hb, '(?im)^X-FileName:') THEN regexp_replace(regexp_extract(hb, '(?im)^X-FileName:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS x_filename
FROM b
