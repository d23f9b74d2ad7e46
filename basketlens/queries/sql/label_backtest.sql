-- uses: shopper_labels
WITH later AS (
    SELECT DISTINCT member_card, store_code, value_d, value_f, value_p
    FROM {customer_value 2019-01-01 2019-04-01}
), outcomes AS (
    SELECT label, unnest(['d', 'f', 'p']) AS measure, unnest([value_d, value_f, value_p]) AS value
    FROM shopper_labels LEFT JOIN later USING (member_card, store_code)
), own AS (
    SELECT label, measure, count(*) AS shoppers, count(value) AS measured, avg(value) AS mean_value
    FROM outcomes GROUP BY label, measure
), duels AS (
    SELECT a.label, measure, avg((1 + sign(a.value - b.value)) / 2) AS separation
    FROM outcomes a JOIN outcomes b USING (measure)
    WHERE a.label <> b.label GROUP BY a.label, measure
)
SELECT own.*,
       (SELECT avg(value) FROM outcomes o WHERE o.measure = own.measure AND o.label <> own.label)
           AS rest_mean,
       separation
FROM own LEFT JOIN duels USING (label, measure)
