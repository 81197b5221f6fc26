-- Percentile cut (p = 50), then listed TFs only.
WITH e AS (SELECT DISTINCT tf, target, importance FROM edges WHERE NOT (CAST(importance AS VARCHAR) IN ('nan', '-nan'))),
t AS (SELECT quantile_cont(abs(importance), 0.5) AS t FROM e)
SELECT tf, target, importance FROM e WHERE abs(importance) >= (SELECT t FROM t) AND tf IN (SELECT tf FROM tfs)
