-- Common database genes whose total over stored entries of layer 'counts' is not zero.
WITH common AS (SELECT g.gene_id FROM genes g LEFT JOIN (SELECT gene_id, count(DISTINCT db) AS n_db FROM rankings GROUP BY gene_id) p USING (gene_id) WHERE (SELECT count(DISTINCT db) FROM rankings) = 0 OR p.n_db = (SELECT count(DISTINCT db) FROM rankings)),
entries AS (SELECT DISTINCT cell_id, gene_id, cnt FROM counts WHERE layer = 'counts')
SELECT gene_id, sum(cnt) AS total FROM entries WHERE gene_id IN (SELECT gene_id FROM common)
GROUP BY gene_id HAVING sum(cnt) <> 0
