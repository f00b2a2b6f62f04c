-- Listed files a tree reader leaves out: hidden names first, else empty content.
SELECT path, CASE WHEN regexp_matches(path, '/[_.]') THEN 'hidden' ELSE 'empty' END AS reason
FROM tagged_files WHERE regexp_matches(path, '/[_.]') OR length = 0
