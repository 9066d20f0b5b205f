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
items AS (
  SELECT item_type, id, CAST(NULL AS BIGINT) AS version, spam_score, moderation_score,
         CASE WHEN spam_score >= t_spam THEN 'spam' WHEN moderation_score >= t_mod THEN 'approved' ELSE 'unapproved' END AS state
  FROM rec
  UNION ALL
  SELECT item_type, id, version, spam_score, moderation_score, state FROM vh
),
moved AS (
  SELECT *, state <> CASE WHEN spam_score >= 8.0 THEN 'spam' WHEN moderation_score >= 2.0 THEN 'approved' ELSE 'unapproved' END AS changed
  FROM items
)
SELECT item_type, id, version,
       CASE WHEN NOT changed THEN spam_score WHEN state = 'spam' THEN 8.0
            WHEN state = 'approved' OR spam_score >= 8.0 THEN 0.0 ELSE spam_score END AS spam_score,
       CASE WHEN NOT changed THEN moderation_score WHEN state = 'approved' THEN 2.0
            WHEN state = 'spam' OR moderation_score >= 2.0 THEN 0.0 ELSE moderation_score END AS moderation_score,
       state, changed
FROM moved
