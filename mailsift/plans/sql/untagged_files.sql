-- Readable files whose path contains no rule fragment, or several.
WITH readable AS (SELECT path FROM tagged_files WHERE length > 0 AND NOT regexp_matches(path, '/[_.]')),
m AS (
  SELECT path,
    (SELECT count(*) FROM folder_rules r WHERE contains(readable.path, r.fragment))::INT AS matches,
    (SELECT r.fragment FROM folder_rules r WHERE contains(readable.path, r.fragment) ORDER BY r.priority LIMIT 1) AS chosen
  FROM readable
)
SELECT path, matches, chosen FROM m WHERE matches <> 1
