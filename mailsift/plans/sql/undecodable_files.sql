-- Readable listed files whose bytes are not valid UTF-8.
SELECT path, length
FROM tagged_files
WHERE length > 0 AND NOT regexp_matches(path, '/[_.]') AND try(decode(content)) IS NULL
