-- Scored cells, cells on (auc > mean + 2 sd) and the threshold, per regulon.
WITH th AS (SELECT regulon, avg(auc) + 2 * stddev_pop(auc) AS threshold FROM auc_scores GROUP BY regulon)
SELECT a.regulon, count(*) AS n_cells, sum(CAST(a.auc > th.threshold AS INTEGER)) AS n_active, max(th.threshold) AS threshold
FROM auc_scores a JOIN th USING (regulon) GROUP BY a.regulon
