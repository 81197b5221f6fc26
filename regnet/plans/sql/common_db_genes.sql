-- Genes of the gene table present in every ranking database.
WITH per_gene AS (SELECT gene_id, count(DISTINCT db) AS n_db FROM rankings GROUP BY gene_id)
SELECT g.gene_id FROM genes g LEFT JOIN per_gene p USING (gene_id)
WHERE (SELECT count(DISTINCT db) FROM rankings) = 0
   OR p.n_db = (SELECT count(DISTINCT db) FROM rankings)
