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
pending AS (
  SELECT s.* FROM stage s LEFT JOIN live l USING (item_type, id)
  WHERE l.version IS NULL OR s.version > l.version
)
SELECT h.item_type, h.id, h.version,
       CASE WHEN a.seq IS NULL THEN h.spam_score WHEN isnan(a.spam_score) THEN NULL ELSE a.spam_score END AS spam_score,
       CASE WHEN a.seq IS NULL THEN h.moderation_score WHEN isnan(a.moderation_score) THEN NULL ELSE a.moderation_score END AS moderation_score,
       CASE WHEN a.seq IS NULL THEN h.title ELSE a.title END AS title,
       CASE WHEN a.seq IS NULL THEN h.last_edited ELSE a.edited_at END AS last_edited,
       a.seq IS NOT NULL AS amended
FROM hist h
LEFT JOIN (SELECT * FROM revision_edits WHERE op = 'amend'
           QUALIFY row_number() OVER (PARTITION BY item_type, id, version ORDER BY seq DESC) = 1) a
  USING (item_type, id, version)
