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
rec AS (
  SELECT DISTINCT s.item_type, s.id, s.author_id,
         CASE WHEN isnan(s.spam_score) THEN NULL ELSE s.spam_score END AS spam_score,
         CASE WHEN isnan(s.moderation_score) THEN NULL ELSE s.moderation_score END AS moderation_score,
         coalesce(p.t_mod, 1.0) AS t_mod, coalesce(p.t_spam, 10.0) AS t_spam
  FROM submissions s LEFT JOIN pol p USING (item_type)
),
counted AS (
  SELECT item_type, id,
         count(*) FILTER (author_id = 1) AS removed,
         count(*) FILTER (author_id IS DISTINCT FROM 1) AS remaining,
         max(version) FILTER (state = 'approved') AS old_version,
         max(version) FILTER (state = 'approved' AND author_id IS DISTINCT FROM 1) AS new_version
  FROM vh GROUP BY item_type, id
)
SELECT *, CASE WHEN old_version IS NOT DISTINCT FROM new_version THEN 'none'
               WHEN new_version IS NULL THEN 'removed' ELSE 'replaced' END AS public_change
FROM counted WHERE removed > 0
UNION ALL
SELECT item_type, id, 1, 0, NULL, NULL,
       CASE WHEN coalesce(spam_score < t_spam, true) AND moderation_score >= t_mod THEN 'removed' ELSE 'none' END
FROM rec WHERE author_id = 1
