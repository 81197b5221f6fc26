-- Genes, motifs and rows of each ranking database.
SELECT db, count(DISTINCT gene_id) AS n_genes, count(DISTINCT motif_id) AS n_motifs, count(*) AS n_rows
FROM rankings GROUP BY db
