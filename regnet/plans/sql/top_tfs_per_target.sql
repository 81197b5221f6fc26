-- Each target's 5 highest-importance TFs of the clean edges.
WITH clean AS (SELECT tf, target, max(importance) AS importance FROM (SELECT DISTINCT tf, target, importance FROM edges) WHERE NOT (CAST(importance AS VARCHAR) IN ('nan', '-nan')) AND tf <> target GROUP BY tf, target)
SELECT target, tf, importance, CAST(rk AS INTEGER) AS rank FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY importance DESC, tf) AS rk FROM clean) WHERE rk <= 5
