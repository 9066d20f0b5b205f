WITH pol AS (
  SELECT item_type,
         CASE WHEN moderation_threshold IS NULL OR moderation_threshold = 0 THEN 1.0 ELSE moderation_threshold END AS t_mod,
         CASE WHEN spam_threshold IS NULL OR spam_threshold = 0 THEN 10.0 ELSE spam_threshold END AS t_spam
  FROM thresholds
),
hist AS (
  SELECT item_type, id, version, created, last_edited, author_id,
         CASE WHEN isnan(spam_score) THEN NULL ELSE spam_score END AS spam_score,
         CASE WHEN isnan(moderation_score) THEN NULL ELSE moderation_score END AS moderation_score,
         title, body
  FROM revisions
),
vh AS (
  SELECT h.*, coalesce(p.t_mod, 1.0) AS t_mod, coalesce(p.t_spam, 10.0) AS t_spam,
         CASE WHEN h.spam_score >= coalesce(p.t_spam, 10.0) THEN 'spam'
              WHEN h.moderation_score >= coalesce(p.t_mod, 1.0) THEN 'approved'
              ELSE 'unapproved' END AS state
  FROM hist h LEFT JOIN pol p USING (item_type)
),
live AS (
  SELECT * FROM vh WHERE state = 'approved'
  QUALIFY row_number() OVER (PARTITION BY item_type, id ORDER BY version DESC) = 1
),
stage AS (
  SELECT * FROM vh QUALIFY row_number() OVER (PARTITION BY item_type, id ORDER BY version DESC) = 1
),
hits AS (
  SELECT * FROM (SELECT * FROM live UNION ALL SELECT * FROM stage WHERE state <> 'approved')
  WHERE contains(lower(title), 'rendrugüi') OR contains(lower(body), 'rendrugüi')
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY item_type, state ORDER BY created, id) - 1 AS position,
         count(*) OVER (PARTITION BY item_type, state) AS total_rows
  FROM hits
)
SELECT item_type, state, position, position // 4 AS page, total_rows, (total_rows + 3) // 4 AS total_pages,
       id, version, created, title
FROM placed
