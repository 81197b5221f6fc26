-- Empirical CDF of activity values per regulon.
WITH h AS (SELECT regulon, auc, count(*) AS n FROM auc_scores GROUP BY regulon, auc)
SELECT regulon, auc, n, sum(n) OVER (PARTITION BY regulon ORDER BY auc) / sum(n) OVER (PARTITION BY regulon) AS cdf FROM h
