-- Counts scaled per cell to the median total of cells with a positive total.
WITH entries AS (SELECT DISTINCT cell_id, gene_id, cnt FROM counts
                 WHERE layer = 'counts' AND cell_id IN (SELECT cell_id FROM cells)),
totals AS (SELECT cell_id, sum(cnt) AS total FROM entries GROUP BY cell_id HAVING sum(cnt) > 0),
target AS (SELECT median(total) AS m FROM totals)
SELECT e.cell_id, e.gene_id, e.cnt * (SELECT m FROM target) / t.total AS value
FROM entries e JOIN totals t USING (cell_id)
