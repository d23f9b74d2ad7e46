-- uses: city_deciles
WITH newer AS (
    SELECT city_code, unnest(['d', 'f', 'p']) AS measure,
           CAST(unnest([value_d, value_f, value_p]) AS DECIMAL(28, 10)) AS amount
    FROM {decile_scores 2019-01-01 2019-04-01}
), banded AS (
    SELECT city_code, measure, copies,
           coalesce(min(k) FILTER (CAST(edge AS DECIMAL(28, 10)) >= amount), 11) AS band
    FROM (SELECT *, count(*) AS copies FROM newer WHERE amount IS NOT NULL GROUP BY ALL)
    JOIN city_deciles USING (city_code, measure)
    GROUP BY city_code, measure, amount, copies
)
SELECT city_code, measure, band, CAST(sum(copies) AS BIGINT) AS member_rows,
       sum(copies) / sum(sum(copies)) OVER (PARTITION BY city_code, measure) AS share
FROM banded
GROUP BY city_code, measure, band
