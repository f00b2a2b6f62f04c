-- Rows, rows with a body, and train / test rows per tag (NULL tag its own group).
SELECT tag, count(*)::BIGINT AS rows, count(body)::BIGINT AS with_body,
  count(*) FILTER (WHERE body IS NOT NULL AND tag IS NOT NULL
                   AND ('0x' || substr(md5('100:' || file), 1, 8))::BIGINT % 100 < 70)::BIGINT AS train_rows,
  count(*) FILTER (WHERE body IS NOT NULL AND tag IS NOT NULL
                   AND ('0x' || substr(md5('100:' || file), 1, 8))::BIGINT % 100 >= 70)::BIGINT AS test_rows
FROM parsed_mail GROUP BY tag
