-- Distinct activity values and row counts per regulon.
SELECT regulon, auc, count(*) AS n FROM auc_scores GROUP BY regulon, auc
