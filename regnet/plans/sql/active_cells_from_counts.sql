-- Activity matrix thresholded per regulon at mean + 2 population sd (strict >).
WITH entries AS (SELECT DISTINCT cell_id, gene_id, cnt FROM counts
             WHERE layer = 'counts' AND cell_id IN (SELECT cell_id FROM cells)
               AND gene_id IN (SELECT gene_id FROM genes)),
dense AS (SELECT c.cell_id, g.gene_id, coalesce(e.cnt, 0.0) AS v
          FROM (SELECT DISTINCT cell_id FROM cells) c CROSS JOIN (SELECT DISTINCT gene_id FROM genes) g
          LEFT JOIN entries e ON e.cell_id = c.cell_id AND e.gene_id = g.gene_id),
ranks AS (SELECT cell_id, gene_id,
                 CAST(row_number() OVER (PARTITION BY cell_id ORDER BY greatest(v, 0.0) DESC, gene_id) - 1 AS INTEGER) AS rnk
          FROM dense),
flat AS (
WITH parsed AS (
  SELECT tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity,
         annotation, context, rank_at_max,
         regexp_extract_all(target_genes, '\(''([^'']*)'', *([^)]*)\)', 0) AS pairs
  FROM regulons
), exploded AS (
  SELECT *, CAST(len(pairs) AS INTEGER) AS n_targets, unnest(pairs) AS pair FROM parsed
)
SELECT tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity,
       annotation, context, rank_at_max, n_targets,
       regexp_extract(pair, '\(''([^'']*)'', *([^)]*)\)', 1) AS target,
       CAST(regexp_extract(pair, '\(''([^'']*)'', *([^)]*)\)', 2) AS DOUBLE) AS weight
FROM exploded
), sig AS (
  SELECT DISTINCT tf || '(+)' AS regulon, target AS gene_id FROM flat WHERE contains(context, 'activating')
  UNION
  SELECT DISTINCT tf || '(-)' AS regulon, target AS gene_id FROM flat WHERE contains(context, 'repressing')),
present AS (SELECT * FROM sig WHERE gene_id IN (SELECT gene_id FROM genes)),
kept AS (SELECT p.regulon, count(*) AS n_present FROM present p GROUP BY p.regulon
         HAVING count(*) >= 0.8 * (SELECT count(*) FROM sig s WHERE s.regulon = p.regulon)),
cut AS (SELECT CAST(round_even(0.05 * (SELECT count(DISTINCT gene_id) FROM genes), 0) AS BIGINT) - 1 AS cutoff),
scores AS (
  SELECT r.cell_id, p.regulon,
         sum((SELECT cutoff FROM cut) - r.rnk) / (((SELECT cutoff FROM cut) + 1) * max(k.n_present)) AS auc
  FROM ranks r JOIN present p USING (gene_id) JOIN kept k ON k.regulon = p.regulon
  WHERE r.rnk < (SELECT cutoff FROM cut)
  GROUP BY r.cell_id, p.regulon),
matrix AS (
  SELECT c.cell_id, n.regulon, coalesce(s.auc, 0.0) AS auc
  FROM (SELECT DISTINCT cell_id FROM cells) c CROSS JOIN (SELECT DISTINCT regulon FROM sig) n
  LEFT JOIN scores s ON s.cell_id = c.cell_id AND s.regulon = n.regulon),
th AS (SELECT regulon, avg(auc) + 2 * stddev_pop(auc) AS threshold FROM matrix GROUP BY regulon)
SELECT m.cell_id, m.regulon, m.auc, th.threshold, CAST(m.auc > th.threshold AS INTEGER) AS active
FROM matrix m JOIN th USING (regulon)
