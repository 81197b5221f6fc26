-- Layer X when integer, else layer 'counts' when integer, else X.
WITH chk AS (
  SELECT layer, bool_and(abs(cnt - round_even(cnt, 0)) <= 1e-8 + 1e-5 * abs(round_even(cnt, 0))) AS ok
  FROM counts GROUP BY layer)
SELECT CASE WHEN coalesce((SELECT ok FROM chk WHERE layer = 'X'), false) THEN 'X'
            WHEN coalesce((SELECT ok FROM chk WHERE layer = 'counts'), false) THEN 'counts'
            ELSE 'X' END AS chosen,
       CASE WHEN coalesce((SELECT ok FROM chk WHERE layer = 'X'), false) THEN 'x_integer'
            WHEN coalesce((SELECT ok FROM chk WHERE layer = 'counts'), false) THEN 'counts_layer'
            ELSE 'no_integer_layer' END AS reason
