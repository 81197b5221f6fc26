-- Vectors stored under key X_pca_custom for cells of the cells table.
SELECT cell_id, CAST(len(vec) AS INTEGER) AS dims, vec FROM cell_embedding
WHERE key = 'X_pca_custom' AND cell_id IN (SELECT cell_id FROM cells)
