-- Cells, genes, kept genes and non-zero entries of listed cells and kept genes.
WITH common AS (SELECT g.gene_id FROM genes g LEFT JOIN (SELECT gene_id, count(DISTINCT db) AS n_db FROM rankings GROUP BY gene_id) p USING (gene_id) WHERE (SELECT count(DISTINCT db) FROM rankings) = 0 OR p.n_db = (SELECT count(DISTINCT db) FROM rankings)),
entries AS (SELECT DISTINCT cell_id, gene_id, cnt FROM counts WHERE layer = 'counts'),
kept AS (SELECT gene_id FROM entries WHERE gene_id IN (SELECT gene_id FROM common)
         GROUP BY gene_id HAVING sum(cnt) <> 0)
SELECT (SELECT count(*) FROM cells) AS n_cells,
       (SELECT count(*) FROM genes) AS n_genes,
       (SELECT count(*) FROM kept) AS n_genes_kept,
       (SELECT count(*) FROM (SELECT DISTINCT cell_id, gene_id FROM entries
                               WHERE cnt <> 0 AND cell_id IN (SELECT cell_id FROM cells)
                                 AND gene_id IN (SELECT gene_id FROM kept))) AS n_entries
