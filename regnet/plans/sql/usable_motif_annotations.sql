-- Annotations with q-value <= 0.001 and identity >= 0; best row per (motif, tf).
SELECT motif_id, tf, motif_similarity_qvalue, orthologous_identity, annotation FROM (
  SELECT *, row_number() OVER (PARTITION BY motif_id, tf ORDER BY motif_similarity_qvalue, orthologous_identity DESC, annotation NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM motif_annotations WHERE motif_similarity_qvalue <= 0.001 AND orthologous_identity >= 0.0))
WHERE rn = 1
