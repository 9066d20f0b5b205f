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
shown AS (
  SELECT item_type, id, version, state = 'approved' AS now,
         coalesce(spam_score < 10.0, true) AND coalesce(moderation_score >= 1.0, false) AS then_
  FROM vh
),
lives AS (
  SELECT item_type, id, max(version) FILTER (now) AS old_version, max(version) FILTER (then_) AS new_version
  FROM shown GROUP BY item_type, id
),
rec AS (
  SELECT DISTINCT s.item_type, s.id,
         CASE WHEN isnan(s.spam_score) THEN NULL ELSE s.spam_score END AS ss,
         CASE WHEN isnan(s.moderation_score) THEN NULL ELSE s.moderation_score END AS ms,
         coalesce(p.t_mod, 1.0) AS t_mod, coalesce(p.t_spam, 10.0) AS t_spam
  FROM submissions s LEFT JOIN pol p USING (item_type)
),
plain AS (
  SELECT item_type, id, coalesce(ss < t_spam, true) AND coalesce(ms >= t_mod, false) AS now,
         coalesce(ss < 10.0, true) AND coalesce(ms >= 1.0, false) AS then_
  FROM rec
)
SELECT item_type, id, CASE WHEN old_version IS NULL THEN 'added' WHEN new_version IS NULL THEN 'removed' ELSE 'replaced' END AS change,
       old_version, new_version
FROM lives WHERE old_version IS DISTINCT FROM new_version
UNION ALL
SELECT item_type, id, CASE WHEN now THEN 'removed' ELSE 'added' END, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM plain WHERE now <> then_
