-- Pearson correlation over all cells (absent = 0) per distinct edge pair.
WITH entries AS (SELECT DISTINCT cell_id, gene_id, cnt FROM counts WHERE layer = 'counts' AND cell_id IN (SELECT cell_id FROM cells)),
pairs AS (SELECT DISTINCT tf, target FROM edges WHERE tf <> target AND tf IN (SELECT gene_id FROM genes) AND target IN (SELECT gene_id FROM genes)),
vals AS (SELECT p.tf, p.target, coalesce(x.cnt, 0.0) AS x, coalesce(y.cnt, 0.0) AS y
  FROM pairs p CROSS JOIN (SELECT DISTINCT cell_id FROM cells) c
  LEFT JOIN entries x ON x.cell_id = c.cell_id AND x.gene_id = p.tf
  LEFT JOIN entries y ON y.cell_id = c.cell_id AND y.gene_id = p.target),
rho AS (SELECT tf, target, CASE WHEN var_pop(x) > 1e-12 AND var_pop(y) > 1e-12 THEN corr(x, y) END AS rho FROM vals GROUP BY tf, target)
SELECT tf, target, rho FROM rho
