-- Folder tag of every listed path: the lowest-priority rule fragment it contains.
SELECT t.path,
  (SELECT r.fragment FROM folder_rules r WHERE contains(t.path, r.fragment) ORDER BY r.priority LIMIT 1) AS tag
FROM tagged_files t
