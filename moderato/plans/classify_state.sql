WITH rec AS (
  SELECT DISTINCT item_type, id,
         CASE WHEN isnan(spam_score) THEN NULL ELSE spam_score END AS s,
         CASE WHEN isnan(moderation_score) THEN NULL ELSE moderation_score END AS m
  FROM submissions
)
SELECT item_type, id,
       CASE WHEN s >= 10.0 THEN 'spam' WHEN m >= 1.0 THEN 'approved' ELSE 'unapproved' END AS state
FROM rec
