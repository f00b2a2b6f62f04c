-- Per parsed column, export rows whose first-match and standard-rule values differ, and one-sided NULLs.
WITH rows AS (SELECT row_number() OVER () AS rid, message FROM mail_export),
a AS (
SELECT rid,
  CASE WHEN contains(message, 'Message-ID:') THEN trim(split_part(split_part(message, 'Message-ID:', 2), chr(10), 1)) END AS message_id,
  CASE WHEN contains(message, 'Date:') THEN trim(split_part(split_part(message, 'Date:', 2), chr(10), 1)) END AS sent_date,
  CASE WHEN contains(message, 'From:') THEN trim(split_part(split_part(message, 'From:', 2), chr(10), 1)) END AS from_addr,
  CASE WHEN contains(message, 'To:') THEN trim(split_part(split_part(message, 'To:', 2), chr(10), 1)) END AS to_addrs,
  CASE WHEN contains(message, 'Subject:') THEN trim(split_part(split_part(message, 'Subject:', 2), chr(10), 1)) END AS subject,
  CASE WHEN contains(message, 'Mime-Version:') THEN trim(split_part(split_part(message, 'Mime-Version:', 2), chr(10), 1)) END AS mime_version,
  CASE WHEN contains(message, 'Content-Type:') THEN trim(split_part(split_part(message, 'Content-Type:', 2), chr(10), 1)) END AS content_type,
  CASE WHEN contains(message, 'Content-Transfer-Encoding:') THEN trim(split_part(split_part(message, 'Content-Transfer-Encoding:', 2), chr(10), 1)) END AS content_transfer_encoding,
  CASE WHEN contains(message, 'X-From:') THEN trim(split_part(split_part(message, 'X-From:', 2), chr(10), 1)) END AS x_from,
  CASE WHEN contains(message, 'X-To:') THEN trim(split_part(split_part(message, 'X-To:', 2), chr(10), 1)) END AS x_to,
  CASE WHEN contains(message, 'X-cc:') THEN trim(split_part(split_part(message, 'X-cc:', 2), chr(10), 1)) END AS x_cc,
  CASE WHEN contains(message, 'X-bcc:') THEN trim(split_part(split_part(message, 'X-bcc:', 2), chr(10), 1)) END AS x_bcc,
  CASE WHEN contains(message, 'X-Folder:') THEN trim(split_part(split_part(message, 'X-Folder:', 2), chr(10), 1)) END AS x_folder,
  CASE WHEN contains(message, 'X-Origin:') THEN trim(split_part(split_part(message, 'X-Origin:', 2), chr(10), 1)) END AS x_origin,
  CASE WHEN contains(message, 'X-FileName:') THEN trim(split_part(split_part(message, 'X-FileName:', 2), chr(10), 1)) END AS x_filename,
  CASE WHEN contains(CASE WHEN contains(message, 'X-FileName:') THEN split_part(message, 'X-FileName:', 2) END, 'nsf')
       THEN split_part(split_part(message, 'X-FileName:', 2), 'nsf', 2) END AS body
FROM rows
),
blk AS (
  SELECT rid, msg,
    regexp_replace(
      regexp_replace(
        CASE WHEN regexp_matches(msg, '\n\r?\n') THEN regexp_extract(msg, '(?s)^(.*?)\n\r?\n', 1) ELSE msg END,
        '\r\n', chr(10), 'g'),
      '\n([ \t])', '\1', 'g') AS hb
  FROM (SELECT rid, regexp_replace(message, '^\s+', '') AS msg FROM rows) m
),
b0 AS (
SELECT rid,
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
FROM blk
),
b AS (
SELECT b0.*,
  CASE WHEN rows.message IS NULL THEN NULL
       ELSE regexp_extract(regexp_replace(rows.message, '^\s+', ''), '(?s)^.*?\n\r?\n(.*)', 1) END AS body
FROM b0 JOIN rows USING (rid)
)
SELECT 'message_id' AS "column",
  count(*) FILTER (WHERE a.message_id IS DISTINCT FROM b.message_id)::BIGINT AS differ,
  count(*) FILTER (WHERE a.message_id IS NULL AND b.message_id IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.message_id IS NOT NULL AND b.message_id IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'sent_date' AS "column",
  count(*) FILTER (WHERE a.sent_date IS DISTINCT FROM b.sent_date)::BIGINT AS differ,
  count(*) FILTER (WHERE a.sent_date IS NULL AND b.sent_date IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.sent_date IS NOT NULL AND b.sent_date IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'from_addr' AS "column",
  count(*) FILTER (WHERE a.from_addr IS DISTINCT FROM b.from_addr)::BIGINT AS differ,
  count(*) FILTER (WHERE a.from_addr IS NULL AND b.from_addr IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.from_addr IS NOT NULL AND b.from_addr IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'to_addrs' AS "column",
  count(*) FILTER (WHERE a.to_addrs IS DISTINCT FROM b.to_addrs)::BIGINT AS differ,
  count(*) FILTER (WHERE a.to_addrs IS NULL AND b.to_addrs IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.to_addrs IS NOT NULL AND b.to_addrs IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'subject' AS "column",
  count(*) FILTER (WHERE a.subject IS DISTINCT FROM b.subject)::BIGINT AS differ,
  count(*) FILTER (WHERE a.subject IS NULL AND b.subject IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.subject IS NOT NULL AND b.subject IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'mime_version' AS "column",
  count(*) FILTER (WHERE a.mime_version IS DISTINCT FROM b.mime_version)::BIGINT AS differ,
  count(*) FILTER (WHERE a.mime_version IS NULL AND b.mime_version IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.mime_version IS NOT NULL AND b.mime_version IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'content_type' AS "column",
  count(*) FILTER (WHERE a.content_type IS DISTINCT FROM b.content_type)::BIGINT AS differ,
  count(*) FILTER (WHERE a.content_type IS NULL AND b.content_type IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.content_type IS NOT NULL AND b.content_type IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'content_transfer_encoding' AS "column",
  count(*) FILTER (WHERE a.content_transfer_encoding IS DISTINCT FROM b.content_transfer_encoding)::BIGINT AS differ,
  count(*) FILTER (WHERE a.content_transfer_encoding IS NULL AND b.content_transfer_encoding IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.content_transfer_encoding IS NOT NULL AND b.content_transfer_encoding IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'x_from' AS "column",
  count(*) FILTER (WHERE a.x_from IS DISTINCT FROM b.x_from)::BIGINT AS differ,
  count(*) FILTER (WHERE a.x_from IS NULL AND b.x_from IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.x_from IS NOT NULL AND b.x_from IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'x_to' AS "column",
  count(*) FILTER (WHERE a.x_to IS DISTINCT FROM b.x_to)::BIGINT AS differ,
  count(*) FILTER (WHERE a.x_to IS NULL AND b.x_to IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.x_to IS NOT NULL AND b.x_to IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'x_cc' AS "column",
  count(*) FILTER (WHERE a.x_cc IS DISTINCT FROM b.x_cc)::BIGINT AS differ,
  count(*) FILTER (WHERE a.x_cc IS NULL AND b.x_cc IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.x_cc IS NOT NULL AND b.x_cc IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'x_bcc' AS "column",
  count(*) FILTER (WHERE a.x_bcc IS DISTINCT FROM b.x_bcc)::BIGINT AS differ,
  count(*) FILTER (WHERE a.x_bcc IS NULL AND b.x_bcc IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.x_bcc IS NOT NULL AND b.x_bcc IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'x_folder' AS "column",
  count(*) FILTER (WHERE a.x_folder IS DISTINCT FROM b.x_folder)::BIGINT AS differ,
  count(*) FILTER (WHERE a.x_folder IS NULL AND b.x_folder IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.x_folder IS NOT NULL AND b.x_folder IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'x_origin' AS "column",
  count(*) FILTER (WHERE a.x_origin IS DISTINCT FROM b.x_origin)::BIGINT AS differ,
  count(*) FILTER (WHERE a.x_origin IS NULL AND b.x_origin IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.x_origin IS NOT NULL AND b.x_origin IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'x_filename' AS "column",
  count(*) FILTER (WHERE a.x_filename IS DISTINCT FROM b.x_filename)::BIGINT AS differ,
  count(*) FILTER (WHERE a.x_filename IS NULL AND b.x_filename IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.x_filename IS NOT NULL AND b.x_filename IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
UNION ALL
SELECT 'body' AS "column",
  count(*) FILTER (WHERE a.body IS DISTINCT FROM b.body)::BIGINT AS differ,
  count(*) FILTER (WHERE a.body IS NULL AND b.body IS NOT NULL)::BIGINT AS compat_null,
  count(*) FILTER (WHERE a.body IS NOT NULL AND b.body IS NULL)::BIGINT AS strict_null
FROM a JOIN b USING (rid)
