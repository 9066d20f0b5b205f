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
vcmd AS (
  SELECT DISTINCT seq, item_type, id, expected_state, command FROM decisions WHERE item_type IN ('WikiPage', 'ForumTopic')
),
vord AS (
  SELECT *, row_number() OVER (PARTITION BY item_type, id ORDER BY seq) AS rn,
         coalesce(command IN ('approve', 'unapprove', 'isspam', 'isham', 'delete')
                  AND expected_state IN ('approved', 'unapproved', 'spam', 'any', 'approved_if_latest'), false) AS valid
  FROM vcmd
),
vinit AS (
  SELECT item_type, id, any_value(t_mod) AS t_mod, any_value(t_spam) AS t_spam,
         list(struct_pack(version := version, s := spam_score, m := moderation_score) ORDER BY version) AS vers
  FROM vh GROUP BY item_type, id
),
vrun AS (
  WITH RECURSIVE r(item_type, id, rn, vers, t_mod, t_spam, tgt, found) AS (
    SELECT k.item_type, k.id, 0, coalesce(i.vers, list_filter(i2.vers, lambda v: false)), i.t_mod, i.t_spam,
           CAST(NULL AS BIGINT), false
    FROM (SELECT DISTINCT item_type, id FROM vcmd) k
    LEFT JOIN vinit i USING (item_type, id)
    LEFT JOIN (SELECT vers FROM vinit LIMIT 1) i2 ON true
    UNION ALL
    SELECT r.item_type, r.id, o.rn,
      CASE WHEN NOT x.hit THEN r.vers
           WHEN o.command = 'delete' THEN list_filter(r.vers, lambda v: v.version <> x.tgt)
           ELSE list_transform(r.vers, lambda v: CASE WHEN v.version = x.tgt THEN struct_pack(
                  version := v.version,
                  s := CASE o.command WHEN 'approve' THEN 0.0 WHEN 'isham' THEN 0.0 WHEN 'isspam' THEN r.t_spam ELSE v.s END,
                  m := CASE o.command WHEN 'approve' THEN r.t_mod WHEN 'unapprove' THEN 0.0 WHEN 'isspam' THEN 0.0 ELSE v.m END)
                ELSE v END) END,
      r.t_mod, r.t_spam, x.tgt, x.hit
    FROM r JOIN vord o ON o.item_type = r.item_type AND o.id = r.id AND o.rn = r.rn + 1,
    LATERAL (
      SELECT CASE WHEN NOT o.valid THEN NULL
                  WHEN o.expected_state = 'approved' THEN lv
                  WHEN o.expected_state = 'approved_if_latest' THEN CASE WHEN lv = sv THEN lv END
                  WHEN o.expected_state = 'any' THEN sv
                  WHEN o.expected_state = 'unapproved' THEN CASE WHEN (lv IS NULL OR sv > lv) AND NOT ss THEN sv END
                  WHEN o.expected_state = 'spam' THEN CASE WHEN (lv IS NULL OR sv > lv) AND ss THEN sv END END AS tgt,
             o.valid AND (CASE WHEN NOT o.valid THEN NULL
                  WHEN o.expected_state = 'approved' THEN lv
                  WHEN o.expected_state = 'approved_if_latest' THEN CASE WHEN lv = sv THEN lv END
                  WHEN o.expected_state = 'any' THEN sv
                  WHEN o.expected_state = 'unapproved' THEN CASE WHEN (lv IS NULL OR sv > lv) AND NOT ss THEN sv END
                  WHEN o.expected_state = 'spam' THEN CASE WHEN (lv IS NULL OR sv > lv) AND ss THEN sv END END) IS NOT NULL AS hit
      FROM (SELECT list_max(list_transform(list_filter(r.vers, lambda v: (v.s < r.t_spam OR v.s IS NULL) AND v.m >= r.t_mod), lambda v: v.version)) AS lv,
                   list_max(list_transform(r.vers, lambda v: v.version)) AS sv,
                   coalesce(list_filter(r.vers, lambda v: v.version = list_max(list_transform(r.vers, lambda w: w.version)))[1].s >= r.t_spam, false) AS ss)
    ) x
  )
  SELECT * FROM r
),
vout AS (
  SELECT o.seq, o.item_type, o.id, o.command, o.expected_state,
         CASE WHEN NOT o.valid THEN 'invalid_command' WHEN NOT a.found THEN 'not_found' ELSE 'applied' END AS outcome,
         CASE WHEN a.found THEN a.tgt END AS target_version,
         CASE WHEN a.found THEN (SELECT CASE WHEN v.s >= b.t_spam THEN 'spam' WHEN v.m >= b.t_mod THEN 'approved' ELSE 'unapproved' END
                                 FROM (SELECT unnest(b.vers) AS v) WHERE v.version = a.tgt) END AS state_before,
         CASE WHEN a.found AND o.command = 'delete' THEN 'deleted'
              WHEN a.found THEN (SELECT CASE WHEN v.s >= a.t_spam THEN 'spam' WHEN v.m >= a.t_mod THEN 'approved' ELSE 'unapproved' END
                                 FROM (SELECT unnest(a.vers) AS v) WHERE v.version = a.tgt) END AS state_after
  FROM vord o
  JOIN vrun b ON b.item_type = o.item_type AND b.id = o.id AND b.rn = o.rn - 1
  JOIN vrun a ON a.item_type = o.item_type AND a.id = o.id AND a.rn = o.rn
)
SELECT item_type, id, version, spam_score, moderation_score, state FROM vh
WHERE (item_type, id) NOT IN (SELECT item_type, id FROM vcmd)
UNION ALL
SELECT item_type, id, v.version, v.s, v.m,
       CASE WHEN v.s >= t_spam THEN 'spam' WHEN v.m >= t_mod THEN 'approved' ELSE 'unapproved' END
FROM (SELECT item_type, id, t_mod, t_spam, unnest(vers) AS v FROM vrun
      QUALIFY rn = max(rn) OVER (PARTITION BY item_type, id))
