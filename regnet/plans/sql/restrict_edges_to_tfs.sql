-- Distinct edges whose tf is a listed TF name (exact).
SELECT DISTINCT tf, target, importance FROM edges WHERE tf IN (SELECT tf FROM tfs)
