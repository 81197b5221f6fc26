-- Listed-TF distinct edges numbered by importance desc (NaN last), tf, target.
SELECT CAST(row_number() OVER (ORDER BY (CAST(importance AS VARCHAR) IN ('nan', '-nan')), importance DESC, tf, target) - 1 AS BIGINT) AS position, tf, target, importance
FROM (SELECT DISTINCT tf, target, importance FROM edges WHERE tf IN (SELECT tf FROM tfs))
