-- Per gene of the gene table: summed count and cells with a positive count.
WITH entries AS (SELECT DISTINCT cell_id, gene_id, cnt FROM counts WHERE layer = 'counts')
SELECT g.gene_id, coalesce(sum(e.cnt), 0.0) AS total,
       count(DISTINCT CASE WHEN e.cnt > 0 THEN e.cell_id END) AS n_cells
FROM genes g LEFT JOIN entries e USING (gene_id) GROUP BY g.gene_id
