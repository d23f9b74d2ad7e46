-- A score is the share of the city's other values that are smaller, rounded up to a tenth.
-- uses: regular_card_values
WITH ranked AS (
    SELECT *,
           IF(value_d IS NULL, 0, rank() OVER (city ORDER BY value_d NULLS LAST) - 1) AS below_d,
           IF(value_f IS NULL, 0, rank() OVER (city ORDER BY value_f NULLS LAST) - 1) AS below_f,
           IF(value_p IS NULL, 0, rank() OVER (city ORDER BY value_p NULLS LAST) - 1) AS below_p
    FROM regular_card_values
    WHERE store_code NOT LIKE '9%' AND store_code <> '353'
    WINDOW city AS (PARTITION BY city_code)
)
SELECT * EXCLUDE (below_d, below_f, below_p),
       ceil(10 * nullif(below_d, 0) / (count(value_d) OVER city - 1)) / 10 AS d_score,
       ceil(10 * nullif(below_f, 0) / (count(value_f) OVER city - 1)) / 10 AS f_score,
       ceil(10 * nullif(below_p, 0) / (count(value_p) OVER city - 1)) / 10 AS p_score
FROM ranked
WINDOW city AS (PARTITION BY city_code)
