-- Per layer: all stored values whole numbers (half-to-even rounding), and row count.
SELECT layer,
       bool_and(abs(cnt - round_even(cnt, 0)) <= 1e-8 + 1e-5 * abs(round_even(cnt, 0))) AS is_integer,
       count(*) AS n_rows
FROM counts GROUP BY layer
