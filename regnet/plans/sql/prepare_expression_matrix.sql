-- Cleaned matrix of the chosen integer layer: listed cells, common expressed genes,
-- non-zero entries, identical rows once.
WITH chk AS (SELECT layer, bool_and(abs(cnt - round_even(cnt, 0)) <= 1e-8 + 1e-5 * abs(round_even(cnt, 0))) AS ok FROM counts GROUP BY layer),
chosen AS (SELECT CASE WHEN coalesce((SELECT ok FROM chk WHERE layer = 'X'), false) THEN 'X' WHEN coalesce((SELECT ok FROM chk WHERE layer = 'counts'), false) THEN 'counts' ELSE 'X' END AS layer),
common AS (SELECT g.gene_id FROM genes g LEFT JOIN (SELECT gene_id, count(DISTINCT db) AS n_db FROM rankings GROUP BY gene_id) p USING (gene_id) WHERE (SELECT count(DISTINCT db) FROM rankings) = 0 OR p.n_db = (SELECT count(DISTINCT db) FROM rankings)),
entries AS (SELECT DISTINCT cell_id, gene_id, cnt FROM counts WHERE layer = (SELECT layer FROM chosen)),
kept AS (SELECT gene_id FROM entries WHERE gene_id IN (SELECT gene_id FROM common)
         GROUP BY gene_id HAVING sum(cnt) <> 0)
SELECT cell_id, gene_id, cnt FROM entries
WHERE cnt <> 0 AND cell_id IN (SELECT cell_id FROM cells) AND gene_id IN (SELECT gene_id FROM kept)
