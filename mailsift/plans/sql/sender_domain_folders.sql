-- How the mail of each sender domain spreads over the predicted folders; NULL domains and NULL predictions are groups of their own.
-- include part_naive_bayes_weights
senders AS (
  SELECT CASE WHEN contains(message, 'From:') THEN trim(split_part(split_part(message, 'From:', 2), chr(10), 1)) END AS sender,
    CASE WHEN contains(message, 'X-FileName:') AND contains(split_part(message, 'X-FileName:', 2), 'nsf')
         THEN split_part(split_part(message, 'X-FileName:', 2), 'nsf', 2) END AS body
  FROM outside_mail
),
docs AS (
  SELECT row_number() OVER () AS rid,
    nullif(lower(regexp_extract(CASE WHEN contains(sender, '@') THEN split_part(sender, '@', -1) END, '^[^\x09-\x0D >]*')), '') AS domain,
    list_filter(regexp_extract_all(lower(body), '[A-Za-z0-9_]+'), lambda x: NOT list_contains(['http', 'https', 'amp', 'rt', 't', 'c', 'the'], x)) AS filtered
  FROM senders
),
-- include part_naive_bayes_scores
, counted AS (SELECT d.domain, s.prediction, count(*) AS messages FROM docs d LEFT JOIN scored s USING (rid) GROUP BY ALL)
SELECT domain, prediction, sum(messages) OVER (PARTITION BY domain)::BIGINT AS domain_messages, messages,
  messages / sum(messages) OVER (PARTITION BY domain) AS share
FROM counted
