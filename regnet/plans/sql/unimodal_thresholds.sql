-- Mean + 2 population sd of activity per regulon.
SELECT regulon, avg(auc) + 2 * stddev_pop(auc) AS threshold FROM auc_scores GROUP BY regulon
