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
SELECT e.seq, e.item_type, e.id,
       coalesce(t.h, 0) + row_number() OVER (PARTITION BY e.item_type, e.id ORDER BY e.seq) AS version,
       coalesce(t.created, first(e.edited_at ORDER BY e.seq) OVER (PARTITION BY e.item_type, e.id)) AS created,
       e.edited_at AS last_edited,
       CASE WHEN e.reset_scores THEN 0.0 WHEN isnan(e.spam_score) THEN NULL ELSE e.spam_score END AS spam_score,
       CASE WHEN e.reset_scores THEN 0.0 WHEN isnan(e.moderation_score) THEN NULL ELSE e.moderation_score END AS moderation_score,
       e.title
FROM revision_edits e
LEFT JOIN (SELECT item_type, id, max(version) AS h, min(created) AS created FROM hist GROUP BY ALL) t USING (item_type, id)
WHERE e.op = 'append'
