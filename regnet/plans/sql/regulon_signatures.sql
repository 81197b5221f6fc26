-- Union of targets per TF and direction, largest weight per target.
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
), tagged AS (
  SELECT tf || '(+)' AS regulon, tf, target, weight FROM flat WHERE contains(context, 'activating')
  UNION ALL
  SELECT tf || '(-)' AS regulon, tf, target, weight FROM flat WHERE contains(context, 'repressing'))
SELECT regulon, tf, target, max(weight) AS weight FROM tagged GROUP BY regulon, tf, target
