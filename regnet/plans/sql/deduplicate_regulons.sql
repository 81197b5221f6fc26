-- Best-NES row per (tf, target); NaN/null last, motif asc, weight desc.
WITH flat AS (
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
)
SELECT tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity, annotation, context, rank_at_max, n_targets, target, weight FROM (SELECT *, row_number() OVER (PARTITION BY tf, target ORDER BY CASE WHEN nes IS NULL OR (CAST(nes AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END, nes DESC, motif_id, weight DESC) AS rn FROM flat) WHERE rn = 1
