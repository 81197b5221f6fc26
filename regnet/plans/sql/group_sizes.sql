-- Cells per exact cell_type value; null is its own group.
SELECT cell_type AS "group", count(*) AS n FROM cells GROUP BY cell_type
