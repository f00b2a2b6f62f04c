-- Present, blank and absent counts of each header over the export (first-match rules, LF).
WITH h AS (
SELECT file,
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
  CASE WHEN contains(message, 'X-FileName:') THEN trim(split_part(split_part(message, 'X-FileName:', 2), chr(10), 1)) END AS x_filename
FROM mail_export
)
SELECT 'Message-ID' AS header, count(message_id)::BIGINT AS present, count(*) FILTER (WHERE message_id = '')::BIGINT AS blank, count(*) FILTER (WHERE message_id IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'Date' AS header, count(sent_date)::BIGINT AS present, count(*) FILTER (WHERE sent_date = '')::BIGINT AS blank, count(*) FILTER (WHERE sent_date IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'From' AS header, count(from_addr)::BIGINT AS present, count(*) FILTER (WHERE from_addr = '')::BIGINT AS blank, count(*) FILTER (WHERE from_addr IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'To' AS header, count(to_addrs)::BIGINT AS present, count(*) FILTER (WHERE to_addrs = '')::BIGINT AS blank, count(*) FILTER (WHERE to_addrs IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'Subject' AS header, count(subject)::BIGINT AS present, count(*) FILTER (WHERE subject = '')::BIGINT AS blank, count(*) FILTER (WHERE subject IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'Mime-Version' AS header, count(mime_version)::BIGINT AS present, count(*) FILTER (WHERE mime_version = '')::BIGINT AS blank, count(*) FILTER (WHERE mime_version IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'Content-Type' AS header, count(content_type)::BIGINT AS present, count(*) FILTER (WHERE content_type = '')::BIGINT AS blank, count(*) FILTER (WHERE content_type IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'Content-Transfer-Encoding' AS header, count(content_transfer_encoding)::BIGINT AS present, count(*) FILTER (WHERE content_transfer_encoding = '')::BIGINT AS blank, count(*) FILTER (WHERE content_transfer_encoding IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'X-From' AS header, count(x_from)::BIGINT AS present, count(*) FILTER (WHERE x_from = '')::BIGINT AS blank, count(*) FILTER (WHERE x_from IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'X-To' AS header, count(x_to)::BIGINT AS present, count(*) FILTER (WHERE x_to = '')::BIGINT AS blank, count(*) FILTER (WHERE x_to IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'X-cc' AS header, count(x_cc)::BIGINT AS present, count(*) FILTER (WHERE x_cc = '')::BIGINT AS blank, count(*) FILTER (WHERE x_cc IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'X-bcc' AS header, count(x_bcc)::BIGINT AS present, count(*) FILTER (WHERE x_bcc = '')::BIGINT AS blank, count(*) FILTER (WHERE x_bcc IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'X-Folder' AS header, count(x_folder)::BIGINT AS present, count(*) FILTER (WHERE x_folder = '')::BIGINT AS blank, count(*) FILTER (WHERE x_folder IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'X-Origin' AS header, count(x_origin)::BIGINT AS present, count(*) FILTER (WHERE x_origin = '')::BIGINT AS blank, count(*) FILTER (WHERE x_origin IS NULL)::BIGINT AS absent FROM h
UNION ALL
SELECT 'X-FileName' AS header, count(x_filename)::BIGINT AS present, count(*) FILTER (WHERE x_filename = '')::BIGINT AS blank, count(*) FILTER (WHERE x_filename IS NULL)::BIGINT AS absent FROM h
