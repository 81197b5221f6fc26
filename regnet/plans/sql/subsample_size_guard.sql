-- A request of twice the cell count never applies; all cells are used.
SELECT count(*) AS total, 2 * count(*) AS requested, 2 * count(*) < count(*) AS applied,
       CASE WHEN 2 * count(*) < count(*) THEN 2 * count(*) ELSE count(*) END AS used_n
FROM cells
