-- Each TF's 50 highest-importance targets of the clean edges.
WITH clean AS (SELECT tf, target, max(importance) AS importance FROM (SELECT DISTINCT tf, target, importance FROM edges) WHERE NOT (CAST(importance AS VARCHAR) IN ('nan', '-nan')) AND tf <> target GROUP BY tf, target)
SELECT tf, target, importance, CAST(rk AS INTEGER) AS rank FROM (SELECT *, row_number() OVER (PARTITION BY tf ORDER BY importance DESC, target) AS rk FROM clean) WHERE rk <= 50
