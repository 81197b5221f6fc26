-- Rows and distinct TFs per regulon table.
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
), stacked AS (SELECT 'flat' AS "table", tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity, annotation, context, rank_at_max, n_targets, target, weight FROM flat UNION ALL SELECT 'filtered', tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity, annotation, context, rank_at_max, n_targets, target, weight FROM (SELECT * FROM flat WHERE coalesce((nes >= 3.0 AND NOT (CAST(nes AS VARCHAR) IN ('nan', '-nan'))), false) AND coalesce(contains(context, 'activating'), false) AND coalesce(annotation = 'gene is directly annotated' OR (starts_with(annotation, 'gene is orthologous to') AND ends_with(annotation, 'which is directly annotated for motif')) OR regexp_matches(annotation, 'which is directly annotated$'), false) AND n_targets >= 10) UNION ALL SELECT 'dedup', tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity, annotation, context, rank_at_max, n_targets, target, weight FROM (SELECT tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity, annotation, context, rank_at_max, n_targets, target, weight FROM (SELECT *, row_number() OVER (PARTITION BY tf, target ORDER BY CASE WHEN nes IS NULL OR (CAST(nes AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END, nes DESC, motif_id, weight DESC) AS rn FROM flat) WHERE rn = 1) UNION ALL SELECT 'filtered_dedup', tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity, annotation, context, rank_at_max, n_targets, target, weight FROM (SELECT tf, motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity, annotation, context, rank_at_max, n_targets, target, weight FROM (SELECT *, row_number() OVER (PARTITION BY tf, target ORDER BY CASE WHEN nes IS NULL OR (CAST(nes AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END, nes DESC, motif_id, weight DESC) AS rn FROM (SELECT * FROM flat WHERE coalesce((nes >= 3.0 AND NOT (CAST(nes AS VARCHAR) IN ('nan', '-nan'))), false) AND coalesce(contains(context, 'activating'), false) AND coalesce(annotation = 'gene is directly annotated' OR (starts_with(annotation, 'gene is orthologous to') AND ends_with(annotation, 'which is directly annotated for motif')) OR regexp_matches(annotation, 'which is directly annotated$'), false) AND n_targets >= 10)) WHERE rn = 1))
SELECT "table", count(*) AS n_rows, count(DISTINCT tf) AS n_tfs FROM stacked GROUP BY "table"
