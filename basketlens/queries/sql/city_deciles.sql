-- uses: decile_scores
WITH measured AS (
    UNPIVOT (SELECT city_code, value_d AS d, value_f AS f, value_p AS p FROM decile_scores)
    ON d, f, p INTO NAME measure VALUE amount
), deciles AS (
    SELECT city_code, measure, count(*) AS n,
           quantile_cont(amount, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS edges
    FROM measured
    GROUP BY city_code, measure
)
SELECT city_code, measure, CAST(k AS INTEGER) AS k, n, round(edges[k + 1], 10) AS edge
FROM deciles, range(11) AS steps (k)
