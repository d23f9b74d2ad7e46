-- Tries 0 and every cutoff at which some value stops passing.
-- uses: label_claims, shopper_labels
WITH open_rows AS (
    SELECT (member_card, store_code) AS shopper,
           IF(allowed.finest, CAST(value_f AS DECIMAL(28, 9)), NULL) AS value_f,
           IF(allowed.bargain, CAST(value_d AS DECIMAL(28, 9)), NULL) AS value_d
    FROM label_claims JOIN shopper_labels USING (member_card, store_code)
    WHERE label <> 'smart'
), trials AS (
    SELECT step, (SELECT count(*) FROM shopper_labels) AS total
    FROM (SELECT ceil(unnest([value_f, value_d]) * 1000) AS step FROM open_rows UNION SELECT 0)
    WHERE step >= 0
), finest AS (
    SELECT 'finest' AS label, step, count(DISTINCT shopper) AS shoppers, total
    FROM trials LEFT JOIN open_rows ON value_f * 1000 > step
    GROUP BY step, total HAVING 10 * shoppers <= total ORDER BY step LIMIT 1
), not_finest AS (
    SELECT shopper, value_d
    FROM open_rows, finest
    QUALIFY bool_or(value_f * 1000 > step) OVER (PARTITION BY shopper) IS NOT TRUE
), bargain AS (
    SELECT 'bargain' AS label, step, count(DISTINCT shopper) AS shoppers, total
    FROM trials LEFT JOIN not_finest ON value_d * 1000 > step
    GROUP BY step, total HAVING 10 * shoppers <= total ORDER BY step LIMIT 1
)
SELECT label, CAST(step AS DOUBLE) / 1000 AS cutoff, shoppers, total
FROM (FROM finest UNION ALL FROM bargain)
