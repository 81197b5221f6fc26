-- Recovery AUC of each candidate module in each motif ranking, zeros included.
WITH clean AS (SELECT tf, target, max(importance) AS importance FROM (SELECT DISTINCT tf, target, importance FROM edges) WHERE NOT (CAST(importance AS VARCHAR) IN ('nan', '-nan')) AND tf <> target GROUP BY tf, target),
entries AS (SELECT DISTINCT cell_id, gene_id, cnt FROM counts WHERE layer = 'counts' AND cell_id IN (SELECT cell_id FROM cells)),
pairs AS (SELECT DISTINCT tf, target FROM edges WHERE tf <> target AND tf IN (SELECT gene_id FROM genes) AND target IN (SELECT gene_id FROM genes)),
vals AS (SELECT p.tf, p.target, coalesce(x.cnt, 0.0) AS x, coalesce(y.cnt, 0.0) AS y
  FROM pairs p CROSS JOIN (SELECT DISTINCT cell_id FROM cells) c
  LEFT JOIN entries x ON x.cell_id = c.cell_id AND x.gene_id = p.tf
  LEFT JOIN entries y ON y.cell_id = c.cell_id AND y.gene_id = p.target),
rho AS (SELECT tf, target, CASE WHEN var_pop(x) > 1e-12 AND var_pop(y) > 1e-12 THEN corr(x, y) END AS rho FROM vals GROUP BY tf, target),
p75 AS (SELECT quantile_cont(importance, 0.75) AS t FROM clean), p90 AS (SELECT quantile_cont(importance, 0.90) AS t FROM clean),
bytf AS (SELECT *, row_number() OVER (PARTITION BY tf ORDER BY importance DESC, target) AS rk FROM clean),
bytg AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY importance DESC, tf) AS rk FROM clean),
ruled AS (
  SELECT tf, target, 'weight>75.0%' AS rule FROM clean WHERE importance > (SELECT t FROM p75)
  UNION ALL SELECT tf, target, 'weight>90.0%' FROM clean WHERE importance > (SELECT t FROM p90)
  UNION ALL SELECT tf, target, 'top50' FROM bytf WHERE rk <= 50
  UNION ALL SELECT tf, target, 'top5perTarget' FROM bytg WHERE rk <= 5
  UNION ALL SELECT tf, target, 'top10perTarget' FROM bytg WHERE rk <= 10
  UNION ALL SELECT tf, target, 'top50perTarget' FROM bytg WHERE rk <= 50),
tagged AS (SELECT r.tf, r.rule, CASE WHEN rho.rho > 0.03 THEN 'activating' WHEN rho.rho < -0.03 THEN 'repressing' END AS direction, r.target AS gene
  FROM ruled r JOIN rho USING (tf, target)),
members AS (SELECT DISTINCT tf, rule, direction, gene FROM (SELECT * FROM tagged UNION ALL SELECT tf, rule, direction, tf FROM tagged) WHERE direction IS NOT NULL),
kept AS (SELECT tf, rule, direction FROM members GROUP BY tf, rule, direction HAVING count(*) >= 20),
modules AS (SELECT m.tf, m.rule, m.direction, m.gene FROM members m JOIN kept USING (tf, rule, direction)),
dbs AS (SELECT db, CAST(round_even(0.05 * count(DISTINCT gene_id), 0) AS BIGINT) - 1 AS cutoff FROM rankings GROUP BY db),
msize AS (SELECT tf, rule, direction, count(*) AS n_module FROM modules GROUP BY ALL),
indb AS (SELECT m.tf, m.rule, m.direction, d.db, m.gene FROM modules m JOIN (SELECT DISTINCT db, gene_id FROM rankings) d ON d.gene_id = m.gene),
kept_db AS (SELECT i.tf, i.rule, i.direction, i.db, count(*) AS n_in_db FROM indb i GROUP BY ALL),
usable AS (SELECT k.* FROM kept_db k JOIN msize s USING (tf, rule, direction) WHERE k.n_in_db >= 0.8 * s.n_module),
hits AS (SELECT i.tf, i.rule, i.direction, i.db, r.motif_id, sum(d.cutoff - r.rnk) AS s
  FROM indb i JOIN rankings r ON r.db = i.db AND r.gene_id = i.gene JOIN dbs d ON d.db = i.db
  WHERE r.rnk < d.cutoff GROUP BY ALL),
aucs AS (SELECT u.tf, u.rule, u.direction, u.db, mo.motif_id,
  coalesce(h.s, 0) / ((d.cutoff + 1) * u.n_in_db) AS auc
  FROM usable u JOIN (SELECT DISTINCT db, motif_id FROM rankings) mo ON mo.db = u.db JOIN dbs d ON d.db = u.db
  LEFT JOIN hits h ON h.tf = u.tf AND h.rule = u.rule AND h.direction = u.direction AND h.db = u.db AND h.motif_id = mo.motif_id)
SELECT tf, rule, direction, db, motif_id, auc FROM aucs
