WITH cmd AS (SELECT DISTINCT seq, item_type, id FROM decisions),
counts AS (SELECT item_type, id, count(*) AS commands FROM cmd GROUP BY item_type, id)
SELECT CAST(row_number() OVER (ORDER BY commands DESC, item_type, id) AS INTEGER) AS rank,
       item_type, id, commands, commands / (SELECT count(*) FROM cmd) AS share
FROM counts
QUALIFY row_number() OVER (ORDER BY commands DESC, item_type, id) <= 20
