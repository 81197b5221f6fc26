-- ln(1 + cnt) per stored entry of layer 'counts', identical rows once.
SELECT cell_id, gene_id, ln(1 + cnt) AS value
FROM (SELECT DISTINCT cell_id, gene_id, cnt FROM counts WHERE layer = 'counts')
